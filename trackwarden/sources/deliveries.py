"""Ingest delivered CSV files with one record per line, loading valid lines and quarantining malformed ones."""

from functools import partial

from pyspark.sql import DataFrame

from trackwarden.config import Run
from trackwarden.errors import InvalidInputError
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.operators.frames import run_concurrently, with_columns_evaluated_once
from trackwarden.operators.joins import lookup_join
from trackwarden.sources.csv_fields import (
    split_fields,
    parse_number,
    with_source_columns,
    strip_carriage_return,
)
from trackwarden.sources.csv_files import CsvFiles, with_line_numbers
from trackwarden.sources.schemas import SOURCE_COLUMNS
from trackwarden.storage.scratch import materialized
from trackwarden.storage.warehouse import Warehouse

RAW_TABLE = "tracks_raw"
QUARANTINE_TABLE = "quarantined_lines"

# Inferred types, from the narrowest to the widest.
_INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def load_delivery(
    warehouse: Warehouse, folder: str, run: Run, manifest: DataFrame | None = None
) -> DataFrame:
    """Overwrite the raw and quarantine tables from the `CsvFiles` under a folder and return the raw table.

    Each line is parsed once into a scratch table, which is deleted after both tables are written. `loaded_at`
    defaults to the run timestamp. An optional `manifest` lists the files and supplies their metadata instead. It maps
    each `path` under the folder to its logical `source_file` (which may span several paths), its `first_line` and
    its `delivered_at`.
    """
    lines = CsvFiles(
        warehouse.spark, folder, whatever_their_name=manifest is not None
    ).lines()
    trimmed = lines.selectExpr(
        "* EXCEPT (line)", f"{strip_carriage_return('line')} AS line"
    )
    with materialized(_parse_lines(trimmed)) as parsed:
        if parsed.isEmpty():
            raise InvalidInputError(f"no CSV file in {folder} has any text")
        records = _with_source_metadata(with_line_numbers(parsed), run, manifest)
        tables = {
            RAW_TABLE: _select_loaded(records),
            QUARANTINE_TABLE: _select_rejected(records),
        }
        writes = [
            partial(warehouse.replace, name, df, run.run_id)
            for name, df in tables.items()
        ]
        raw, _ = run_concurrently(warehouse.spark, writes)
    return raw


def loaded_tracks(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into typed rows, dropping malformed lines and invalid numbers. Ranges are not validated."""
    return _select_loaded(_parse_lines(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered lines that fail to parse, with the reason and the first invalid numeric column, if any."""
    return _select_rejected(_parse_lines(lines))


def store_rejected(lines: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Overwrite the quarantine table with the `rejected_lines` of a delivery and return it."""
    return warehouse.replace(QUARANTINE_TABLE, rejected_lines(lines), run.run_id)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column, flagging schema drift if it is wider than declared."""
    headers = lines.filter("line_no = 1").select("source_file", "line")
    records = _with_fields(
        lookup_join(lines, headers, ["source_file", "line"], "left_anti")
    ).filter("well_shaped")
    values = records.selectExpr("source_file", "posexplode(fields) AS (index, text)")
    type_rank_expr = f"""CASE WHEN text = '' THEN 0
        WHEN {parse_number("text", "bigint")} IS NOT NULL THEN 1
        WHEN {parse_number("text", "double")} IS NOT NULL THEN 2 ELSE 3 END"""
    column_stats = values.groupBy("source_file", "index").agg(
        *named_exprs(value_count="count_if(text != '')", width=f"max({type_rank_expr})")
    )

    types_expr = _array_literal(_INFERRED_TYPES)
    declared_types = [
        "bigint" if dtype == "int" else dtype for dtype in SOURCE_COLUMNS.values()
    ]
    return column_stats.select(
        "source_file",
        *named_exprs(
            column_name=f"{_array_literal(list(SOURCE_COLUMNS))}[index]",
            value_count="value_count",
            inferred_type=f"{types_expr}[width]",
            declared_type=f"{_array_literal(declared_types)}[index]",
            drifted=f"width >= array_position({types_expr}, declared_type)",
        ),
    )


def _with_source_metadata(
    df: DataFrame, run: Run, manifest: DataFrame | None
) -> DataFrame:
    if manifest is None:
        return df.select(
            "*", *named_exprs(source_file="path", delivered_at=literal(run.run_at))
        )
    first_line = "coalesce(first_line, raise_error(path || ' is not in the manifest'))"
    return lookup_join(df, manifest, ["path"]).selectExpr(
        "* EXCEPT (line_no)", f"{first_line} + line_no - 1 AS line_no"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array without outer quotes and a `well_shaped` flag for valid quoting and field count."""
    well_shaped_exprs = named_exprs(
        well_shaped=f"array_size(fields) <=> {len(SOURCE_COLUMNS)}"
    )
    return with_columns_evaluated_once(lines, fields=split_fields("line")).select(
        "*", *well_shaped_exprs
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the source columns and add a rejection `reason` on failure. Only rejected lines keep their raw text."""
    fields = {
        name: f"get(fields, {index})" for index, name in enumerate(SOURCE_COLUMNS)
    }
    return with_source_columns(_with_fields(lines), fields).selectExpr(
        "* EXCEPT (line, fields, well_shaped, bad_number)",
        "CASE WHEN NOT well_shaped THEN 'bad_shape' WHEN bad_number IS NOT NULL THEN 'bad_number' END AS reason",
        "IF(well_shaped, bad_number, NULL) AS column_name",
        "nvl2(reason, line, NULL) AS line",
    )


def _select_loaded(parsed: DataFrame) -> DataFrame:
    valid_records = parsed.filter("line_no != 1 AND reason IS NULL")
    return valid_records.select(
        *SOURCE_COLUMNS,
        *named_exprs(loaded_at="delivered_at"),
        "source_file",
        "line_no",
    )


def _select_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter("line_no != 1 AND line != ''").select(
        "source_file", "line_no", "line", "reason", "column_name"
    )


def _array_literal(values: list[str]) -> str:
    return f"array({', '.join(map(literal, values))})"
