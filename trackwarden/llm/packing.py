"""Pack document pieces into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces are placed from longest to shortest, each into the open sequence with the smallest remaining capacity that
fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from trackwarden.functions.sql import named_exprs
from trackwarden.llm.batches import unique_column_name
from trackwarden.llm.shuffles import checkpoint_and_cleanup


class CapacityTree:
    """Segment tree of sequences indexed by remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, sequence_id: int, remaining: int) -> None:
        self._with_room.setdefault(remaining, []).append(sequence_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set(remaining, 0)
        return sequence_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order and return their zero-based sequence ids and offsets within those sequences."""
    open_sequences = CapacityTree(capacity)
    n_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_shard: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, each packed by one task. All shards have the
    same length distribution, so sharding costs only about one extra sequence per shard. Length ties are broken by
    `doc_id` and `piece`. Duplicate rows and rows with a null `doc_id` are packed too. Only pieces with a null or zero
    `length` are dropped, and a piece longer than `capacity` raises ValueError. Empty input returns no rows. Existing
    `sequence_id` and `offset` columns are replaced, and other columns pass through.
    """
    pieces = checkpoint_and_cleanup(
        pieces.drop("sequence_id", "offset").filter("length > 0")
    )
    n_pieces, max_length = pieces.agg(count("*"), F.max("length")).first()
    if n_pieces and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    shards = max(1, math.ceil(n_pieces / pieces_per_shard))

    # Salt with the checkpoint file's row index: it spreads duplicate rows across shards and is stable on task retries.
    row_hash = xxhash64("doc_id", "piece", pieces.metadataColumn("_metadata").row_index)
    shard_column = unique_column_name(pieces, "_shard")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    pack = partial(
        _pack_shard, shard_column=shard_column, shards=shards, capacity=capacity
    )
    sharded = pieces.withColumn(shard_column, pmod(row_hash, lit(shards)))
    return sharded.groupBy(shard_column).applyInArrow(lambda table: pack(table), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, total `length`, and `pieces` with their offsets."""
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, piece, ids)))"
    sequences = packed.groupBy("sequence_id").agg(
        *named_exprs(length="sum(length)", parts=parts_expr)
    )
    return sequences.select(
        "sequence_id",
        "length",
        *named_exprs(
            ids="aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids))"
        ),
        *named_exprs(
            pieces="transform(parts, part -> struct(part.doc_id, part.piece, part.offset))"
        ),
    )


def _pack_shard(
    pieces: pa.Table, shard_column: str, shards: int, capacity: int
) -> pa.Table:
    shard_id = pieces[shard_column][0].as_py()
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    local_ids, offsets = best_fit(pieces["length"].to_pylist(), capacity)
    return (
        pieces.drop_columns(shard_column)
        .append_column(
            "sequence_id",
            pa.array(
                [local_id * shards + shard_id for local_id in local_ids], pa.int64()
            ),
        )
        .append_column("offset", pa.array(offsets, pa.int64()))
    )
