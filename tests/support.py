"""Helpers for building small test inputs and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from trackwarden.operators.frames import create_local_df
from trackwarden.sources.schemas import SOURCE_COLUMNS, TABLES, to_ddl
from trackwarden.storage.files import Files

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def track(**values) -> dict:
    """Build a raw track that passes every check, then apply `values` as overrides. All names are fictional."""
    return {
        "track_id": "T1",
        "track_name": "Song",
        "artist_name": "Ann",
        "album_name": "Album",
        "genre": "pop",
        "release_date": "2020-02-03",
        "country": "XA",
        "label": "Label",
        "explicit": 0,
        "energy": 0.5,
        "danceability": 0.5,
        "instrumentalness": 0.1,
        "tempo": 120.0,
        "loudness": -8.0,
        "duration_ms": 180_000,
        "musical_key": 1,
        "musical_mode": 1,
        "popularity": 50.0,
        "stream_count": 1000,
        "loaded_at": datetime(2025, 12, 1, 6),
        "source_file": "landing/feed_a/2025-12-01/tracks.csv",
        "batch_no": 1,
    } | values


def make_table_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing fields with null."""
    columns = TABLES[table]
    return create_local_df(
        spark,
        [[record.get(name) for name in columns] for record in records],
        to_ddl(columns),
    )


def make_raw_tracks_df(spark: SparkSession, *tracks: Mapping) -> DataFrame:
    return make_table_df(spark, "tracks_raw", tracks)


def write_parquet(path: Path, table: str, records: Iterable[Mapping]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(data_dir: Path, **records_by_table: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        write_parquet(
            data_dir / f"{table}.parquet", table, records_by_table.get(table, [])
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps as naive UTC datetimes."""
    return _to_arrow_table(df).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single requested column, or sorted tuples otherwise. Nulls sort last."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or ["*"]))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = values(df, key_column, *columns)
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows), f"{key_column} repeats"
    return mapping


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def brute_force_components(edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component using a naive in-memory algorithm."""
    components = {}
    for a, b in edges:
        larger, smaller = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def to_csv_text(
    tracks: Iterable[Mapping], columns: Sequence[str] = tuple(SOURCE_COLUMNS)
) -> str:
    buffer = StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", lineterminator="\n")
    writer.writeheader()
    writer.writerows(tracks)
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, committed: bool = False) -> Iterator[None]:
    """Simulate a crash once `table`'s files are written: just before the commit, or just after if `committed`."""
    commit = Files.write_text

    def commit_with_crash(files: Files, path: str, text: str) -> None:
        is_target_table = path.split("/")[-3] == table
        if committed or not is_target_table:
            commit(files, path, text)
        if is_target_table:
            raise SimulatedCrash(f"stopped at {table}")

    with patch.object(Files, "write_text", commit_with_crash), pytest.raises(
        Exception, match=f"stopped at {table}"
    ):
        yield


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared with a small tolerance."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }

    column_order = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values()) for row in table.select(column_order).to_pylist()),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        differences = {
            name: pair
            for name, *pair in zip(column_order, left, right, strict=True)
            if not _values_equal(*pair)
        }
        assert not differences, f"{differences} in {left}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_key(row: tuple) -> list:
    return [
        (2, 0) if value is None else (1, 0) if _is_nan(value) else (0, value)
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            _is_nan(left) and _is_nan(right)
        )
    return left == right


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
