"""Arrow helpers for running NumPy code over a DataFrame's text in bounded-size chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use tens of bytes per character, so small chunks keep Python worker memory low.
CHUNK_BYTES = 2**19
# Spark's default 64 MiB batch is copied several times in both the JVM and Python, all outside the executor heap.
ARROW_BATCH_BYTES = 2**21
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The cleaned `text` column used by every operator: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"


def use_small_arrow_batches() -> None:
    """Set a small Arrow batch size on the active session, unless one is already configured."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a deterministic function of Arrow arrays as a UDF."""
    use_small_arrow_batches()
    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a downstream filter.
    return arrow_udf(func, return_type).asNondeterministic()


def chunk_by_size(sizes: Sequence[int], limit: int) -> list[slice]:
    """Group consecutive items into slices with a total size of about `limit`. Oversized items are never split."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def apply_text_udf(
    func: Callable[[list[str]], Sequence],
    return_type: str,
    text_expr: str = CLEAN_TEXT_EXPR,
) -> Column:
    """Apply `func` to `text_expr` as an Arrow UDF. It takes a list of non-null strings and returns a value for each."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk].to_pylist())
            for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        ]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    return make_arrow_udf(process_batch, return_type)(expr(text_expr))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Sequence]], schema: str
) -> DataFrame:
    """Transform each chunk of `df` with `func`, which returns output columns by name. `text` must be non-null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), arrow_schema)

    use_small_arrow_batches()
    return df.mapInArrow(process_batches, schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df` (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
