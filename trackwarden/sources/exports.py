"""Load catalogue exports: CSV files with a header row, where the column order can differ between files.

Quoted fields may contain line breaks. Spark's CSV reader would process such a file in a single task. Here lines are
read in parallel, and only the few lines with an odd number of quotes are compared to find multiline record boundaries.
Unlike a supplier delivery, an export is loaded all or nothing: one malformed record rejects the whole file.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from trackwarden.config import Run
from trackwarden.errors import InvalidInputError
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.operators.frames import (
    create_local_df,
    union_all,
    with_columns_evaluated_once,
)
from trackwarden.operators.joins import null_safe_join, lookup_join
from trackwarden.operators.selection import keep_first
from trackwarden.sources.csv_fields import (
    split_fields,
    is_well_quoted,
    with_source_columns,
    strip_carriage_return,
)
from trackwarden.sources.csv_files import CsvFiles, with_line_numbers
from trackwarden.sources.deliveries import RAW_TABLE
from trackwarden.sources.schemas import SOURCE_COLUMNS
from trackwarden.storage.scratch import materialize, materialized
from trackwarden.storage.warehouse import Warehouse

FAILED_EXPORTS_TABLE = "failed_exports"

# Short aliases that some exports use for source columns.
SHORT_NAMES = {"musical_key": "key", "musical_mode": "mode"}

_BAD_QUOTE = "'a stray or unclosed quote'"


def load_exports(
    warehouse: Warehouse,
    folder: str,
    run: Run,
    manifest_df: DataFrame | None = None,
    stop_on_failure: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the raw table with the valid `CsvFiles` under a folder and return it.

    Rejected files are recorded in `failed_exports` with a `status` (`bad_header` or `bad_row`) and the `line_no` and
    `problem` of their first error. With `stop_on_failure`, an invalid file raises instead and no table is modified.
    `aliases` maps source columns to alternative header names. If `manifest_df` is given, files are read regardless
    of their extension, and the manifest maps each `path` to its `source_file` name.
    """
    files = CsvFiles(
        warehouse.spark, folder, whatever_their_name=manifest_df is not None
    )
    files_df = create_local_df(
        warehouse.spark,
        [(path, path) for path in files.paths],
        "path string, source_file string",
    )
    if manifest_df is not None:
        joined_df = files_df.select("path").join(manifest_df, "path", "left")
        files_df = joined_df.selectExpr(
            "path", "coalesce(source_file, path) AS source_file"
        )

    def raise_on_failure(errors_df: DataFrame) -> None:
        if stop_on_failure and (error := errors_df.orderBy("source_file").first()):
            raise InvalidInputError(
                f"{error.source_file}, line {error.line_no or 1}: {error.problem}"
            )

    with materialized(files.lines()) as lines_df:
        records_df = _assemble_records(with_line_numbers(lines_df))
        headers_df = materialize(_parse_headers(files_df, records_df, aliases or {}))
        bad_headers_df = _get_first_error_per_file(headers_df, "bad_header")
        raise_on_failure(bad_headers_df)
        with materialized(
            _parse_records(records_df, headers_df.filter("problem IS NULL"))
        ) as parsed_df:
            failed_df = materialize(
                union_all(
                    [bad_headers_df, _get_first_error_per_file(parsed_df, "bad_row")]
                )
            )
            raise_on_failure(failed_df)
            warehouse.replace(FAILED_EXPORTS_TABLE, failed_df, run.run_id)
            valid_df = null_safe_join(
                parsed_df, failed_df.select("source_file"), ["source_file"], "left_anti"
            )
            raw_df = valid_df.select(
                *SOURCE_COLUMNS,
                *named_exprs(loaded_at=literal(run.run_at)),
                "source_file",
            )
            return warehouse.replace(RAW_TABLE, raw_df, run.run_id)


def export_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest load's rows with `status` set to `loaded`, plus one otherwise null row per failed file."""
    loaded_df = warehouse.read(RAW_TABLE).select("*", *named_exprs(status="'loaded'"))
    return union_all(
        [
            loaded_df,
            warehouse.read(FAILED_EXPORTS_TABLE).select("source_file", "status"),
        ]
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return each non-empty `record` with its `path` and starting `line_no`."""
    tagged_df = lookup_join(
        lines_df, _find_multiline_record_lines(lines_df), ["path", "line_no"]
    )
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    multiline_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("path", "first_line")
        .agg(*named_exprs(line=concat_expr))
    )
    records_df = union_all(
        [
            tagged_df.filter("first_line IS NULL"),
            multiline_df.withColumnRenamed("first_line", "line_no"),
        ]
    )
    return records_df.select(
        "path", "line_no", *named_exprs(record=strip_carriage_return("line"))
    ).filter("record != ''")


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's `first_line`.

    Lines with an odd number of quotes alternately open and close a multiline record. Invalid pairs are left unmerged
    and fail parsing later, so a stray quote never pulls the rest of its file into a single task.
    """
    unbalanced_df = lines_df.filter(
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    )
    window = "OVER (PARTITION BY path ORDER BY line_no)"
    boundary_flags = named_exprs(
        opens=is_well_quoted("""line || '"'"""),
        closes=is_well_quoted("""'"' || trimmed"""),
    )
    boundaries_df = (
        unbalanced_df.select("*", *named_exprs(trimmed=strip_carriage_return("line")))
        .select("path", "line_no", *boundary_flags)
        .select(
            "*",
            *named_exprs(
                turn=f"row_number() {window}",
                next=f"lead(struct(line_no, closes)) {window}",
            ),
        )
    )
    pairs_df = boundaries_df.filter("turn % 2 = 1 AND opens AND next.closes")
    return pairs_df.selectExpr(
        "path",
        "line_no AS first_line",
        "explode(sequence(line_no, next.line_no)) AS line_no",
    )


def _parse_headers(
    files_df: DataFrame, records_df: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return each file's header `line_no`, `width`, source column positions (`places`) and any `problem`."""
    first_lines_df = records_df.groupBy("path").agg(
        *named_exprs(line_no="min(line_no)")
    )
    headers_df = files_df.join(
        lookup_join(records_df, first_lines_df, ["path", "line_no"], "left_semi"),
        "path",
        "left",
    )
    header_name_exprs = {name: literal(name) for name in SOURCE_COLUMNS}
    header_name_exprs |= {
        name: f"IF(array_contains(titles, {header_name_exprs[name]}), {header_name_exprs[name]}, {literal(alias)})"
        for name, alias in aliases.items()
    }
    parsed_df = with_columns_evaluated_once(headers_df, titles=split_fields("record"))
    parsed_df = parsed_df.select(
        "*", *named_exprs(names=f"array({', '.join(header_name_exprs.values())})")
    )
    layout_cols = named_exprs(
        width="array_size(titles)",
        places="transform(names, name -> int(array_position(titles, name)) - 1)",
        missing="array_join(array_except(names, titles), ', ')",
        repeated="array_join(filter(names, name -> size(array_remove(titles, name)) < size(titles) - 1), ', ')",
    )
    error_expr = f"""CASE WHEN record IS NULL THEN 'no header' WHEN titles IS NULL THEN {_BAD_QUOTE}
        WHEN missing != '' THEN 'the header lacks ' || missing
        WHEN repeated != '' THEN 'the header repeats ' || repeated END"""
    layouts_df = parsed_df.select("*", *layout_cols)
    return layouts_df.select(
        "path",
        "source_file",
        "line_no",
        "width",
        "places",
        *named_exprs(problem=error_expr),
    )


def _parse_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse the records of files with a valid header into source columns, reporting parse errors in `problem`."""
    layouts_df = headers_df.drop("problem").withColumnRenamed("line_no", "header_line")
    data_df = null_safe_join(records_df, layouts_df, ["path"], "inner").filter(
        "line_no > header_line"
    )
    field_exprs = {
        name: f"get(fields, places[{index}])"
        for index, name in enumerate(SOURCE_COLUMNS)
    }
    error_expr = f"""CASE WHEN fields IS NULL THEN {_BAD_QUOTE}
        WHEN size(fields) != width THEN size(fields) || ' fields instead of ' || width
        ELSE 'an unreadable number in ' || bad_number END"""
    typed_df = with_source_columns(
        with_columns_evaluated_once(data_df, fields=split_fields("record")), field_exprs
    )
    return typed_df.select(
        *SOURCE_COLUMNS, "source_file", "line_no", *named_exprs(problem=error_expr)
    )


def _get_first_error_per_file(df: DataFrame, status: str) -> DataFrame:
    errors_df = df.filter("problem IS NOT NULL").select(
        "source_file", "line_no", "problem"
    )
    return keep_first(errors_df, ["source_file"], ["line_no"]).select(
        "*", *named_exprs(status=literal(status))
    )
