"""Discover CSV files under a folder and read their lines in parallel, with one task per input split."""

import re

from pyspark.sql import DataFrame, SparkSession

from trackwarden.errors import InvalidInputError
from trackwarden.functions.sql import named_exprs
from trackwarden.operators.frames import union_all
from trackwarden.operators.joins import lookup_join
from trackwarden.storage.files import Files
from trackwarden.storage.scratch import create_scratch_folder

_CSV_GLOB = "*.{[cC][sS][vV],[cC][sS][vV].gz,[cC][sS][vV].bz2}"
_CSV_NAME = re.compile(r"\.[cC][sS][vV](\.gz|\.bz2)?\Z")
_COMPRESSED_CSV_NAME = re.compile(
    r"\.csv\.(gz|bz2|zip|xz|7z|zst|lz4|rar)\Z", re.IGNORECASE
)
# Spark's readers treat files and folders with these prefixes as hidden and skip them.
_HIDDEN_PATH = re.compile(r"(^|/)(\.|_(?![^/]*=))")


class CsvFiles:
    """The `.csv` files (case-insensitive) under a folder, optionally compressed as `.gz` or `.bz2`.

    If `whatever_their_name` is set, selects all files that Spark does not treat as hidden, regardless of extension.
    `paths` lists them relative to the folder. Raises `InvalidInputError` if a CSV file uses an unsupported
    compression format, or if no files are found, so that a missing delivery never empties a table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, whatever_their_name: bool = False
    ):
        self._spark, self._folder = spark, folder
        self._files = Files(spark, folder)
        self._glob = "*" if whatever_their_name else _CSV_GLOB
        self._found = _leaves(self._files, folder)
        if whatever_their_name:
            self.paths = [path for path in self._found if not _HIDDEN_PATH.search(path)]
        else:
            self.paths = [path for path in self._found if _CSV_NAME.search(path)]
        if unsupported := [
            path
            for path in self._found
            if _COMPRESSED_CSV_NAME.search(path) and not _CSV_NAME.search(path)
        ]:
            raise InvalidInputError(
                f"cannot unpack {', '.join(unsupported)} in {folder}"
            )
        if not self.paths:
            raise InvalidInputError(f"no CSV file in {folder}")

    def lines(self) -> DataFrame:
        """Read each `line` without its line feed, with its file `path` and the metadata `with_line_numbers` needs."""
        line_dfs = [_read_lines(self._spark, self._folder, self._glob)]
        if hidden_paths := [path for path in self.paths if _HIDDEN_PATH.search(path)]:
            scratch_folder = create_scratch_folder(self._spark)
            for path in hidden_paths:
                self._files.copy(
                    self._found[path],
                    scratch_folder,
                    f"{scratch_folder.path}/x{path.replace('/', '/x')}",
                )
            hidden_df = _read_lines(self._spark, scratch_folder.path, "*")
            line_dfs.append(
                hidden_df.selectExpr(
                    "* EXCEPT (path)", "substring(replace(path, '/x', '/'), 2) AS path"
                )
            )
        return union_all(line_dfs)


def with_line_numbers(materialized_lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to rows derived from `CsvFiles.lines`. The input must be unfiltered.

    Row IDs are consecutive within a split, and the row counts of preceding splits give the offset. The IDs depend
    on how files are assigned to tasks, so the input must be materialized first.
    """
    splits = materialized_lines.groupBy("path", "split").agg(
        *named_exprs(size="count(*)", last_id="max(row_id)")
    )
    offsets = splits.selectExpr(
        "path",
        "split",
        "sum(size) OVER (PARTITION BY path ORDER BY split) - last_id AS shift",
    )
    lines_with_offsets = lookup_join(materialized_lines, offsets, ["path", "split"])
    return lines_with_offsets.selectExpr(
        "* EXCEPT (split, row_id, shift)", "row_id + shift AS line_no"
    )


def _leaves(files: Files, folder: str) -> dict[str, str]:
    """Recursively list files as a mapping of relative to full paths, excluding Spark's uncommitted output."""
    paths, depth = {}, 1
    while matches := files.glob(folder + "/*" * depth):
        paths |= {"/".join(path.split("/")[-depth:]): path for path in matches}
        depth += 1
    parents = {path.rpartition("/")[0] for path in paths}
    return {
        path: full_path
        for path, full_path in paths.items()
        if path not in parents and "_temporary" not in path.split("/")
    }


def _read_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    text_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob
    )
    encoded_path = (
        f"substring(_metadata.file_path, {len(Files(spark, folder).uri(folder)) + 2})"
    )
    return text_df.select(
        *named_exprs(
            path=f"url_decode(replace({encoded_path}, '+', '%2B'))",
            split="_metadata.file_block_start",
            row_id="monotonically_increasing_id()",
            line="value",
        )
    )
