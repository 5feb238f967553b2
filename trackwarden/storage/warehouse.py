"""Named Parquet tables with atomic writes and idempotent retries."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackwarden.errors import TableNotBuiltError
from trackwarden.functions.sql import named_exprs
from trackwarden.operators.frames import create_local_df, union_all
from trackwarden.operators.joins import null_safe_join, anti_join
from trackwarden.storage.files import DENSE_PARQUET_OPTIONS, Files
from trackwarden.storage.scratch import create_scratch_folder
from trackwarden.storage.table_folder import (
    COMMIT_MARKER,
    Mode,
    TableFolder,
    WriteAttempt,
    digest,
)

logger = logging.getLogger(__name__)

# Number of same-tier upserts compacted into one. Tiered compaction keeps write amplification logarithmic.
UPSERTS_PER_COMPACTION = 4


class StagedWrite(NamedTuple):
    """Data files that are fully written but not yet committed to their table."""

    table: TableFolder
    write: WriteAttempt
    details: Mapping[str, Any]

    def commit(self, upstream_versions: Mapping[str, str] | None = None) -> None:
        self.table.commit(
            self.write, {**self.details, "basis": dict(upstream_versions or {})}
        )
        logger.info("wrote %s", self.write.folder)


class Warehouse:
    """A set of tables under one root folder. Each table supports one writer at a time.

    A write can carry a `label`, such as a run ID or micro-batch number, which acts as an idempotency key for retries.
    `sources` are read-only external tables that are read like any other table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._sources = dict(sources or {})
        self._files = Files(spark, self.root)

    @classmethod
    def temporary(
        cls, spark: SparkSession, sources: Mapping[str, DataFrame] | None = None
    ) -> Self:
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark).path, sources)

    def area(self, name: str) -> "Warehouse":
        """Return a separate table namespace nested in this warehouse."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def tables(self) -> list[str]:
        stored_tables = {
            marker.split("/")[-3]
            for marker in self._files.glob(f"{self.root}/*/*/{COMMIT_MARKER}")
        }
        return sorted({*stored_tables, *self._sources})

    def exists(self, name: str) -> bool:
        return name in self._sources or bool(self._table(name).live)

    def is_current(self, name: str, label: str) -> bool:
        """Return whether the latest write to a table has this label."""
        return any(
            write.label_digest == digest(label) for write in self._table(name).live[-1:]
        )

    def state(self, name: str) -> str:
        """Return a version ID that changes with every write. It is empty for a source or a missing table."""
        return "".join(write.name for write in self._table(name).live[-1:])

    def basis(self, name: str) -> dict[str, str]:
        """Return the upstream versions that a replaced table was built from, if its writer recorded them."""
        table = self._table(name)
        return table.details(table.live[-1]).get("basis", {}) if table.live else {}

    def location(self, name: str) -> str:
        """Return the folder containing the plain Parquet files of a replaced or compacted table."""
        first_write, *later_writes = self._live(name)
        if later_writes or first_write.mode == "upsert":
            raise ValueError(f"{name} is spread over several writes; compact it first")
        return first_write.folder

    def partitions(self, name: str, column: str) -> list[str]:
        """List the partition values of a replaced table without reading any data."""
        return [
            unquote(folder.rpartition("=")[2])
            for folder in self._files.glob(f"{self.location(name)}/{column}=*")
        ]

    def superseded_folders(self, name: str) -> list[str]:
        """List folders that are no longer part of a table. They can be deleted once no query or retry needs them."""
        return [write.folder for write in self._table(name).superseded()]

    def read(self, name: str, from_day: date = date.min) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame.

        Appends whose `last_day` is before `from_day` are pruned. Older rows in other writes are still returned.
        """
        return (
            self._sources[name]
            if name in self._sources
            else self._read(name, self._live(name), from_day)
        )

    def read_together(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read tables written by the same run. Raise if a later run has replaced only some of them."""
        writes_by_table = {name: self._live(name) for name in names}
        if len({writes[-1].label_digest for writes in writes_by_table.values()}) > 1:
            raise TableNotBuiltError(
                f"{', '.join(names)} come from different runs; finish the build first"
            )
        return {
            name: self._read(name, writes) for name, writes in writes_by_table.items()
        }

    def replace(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: str | None = None,
        upstream_versions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with `df` and return the stored data."""
        staged_write = self.draft(name, df, label, partition_by)
        staged_write.commit(upstream_versions)
        return self._scan([staged_write.write], df.schema)

    def draft(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: str | None = None,
    ) -> StagedWrite:
        """Stage the data files, the slow part of `replace`. The table is unchanged until the write is committed."""
        table = self._writable(name)
        return _stage_write(
            table, table.next_write("full", label), df, partition_by=partition_by
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        last_day: date | None = None,
    ) -> None:
        """Append rows, unless this label is already committed. No row may be dated after `last_day`."""
        table = self._writable(name)
        if any(write.mode == "upsert" for write in table.live):
            raise ValueError(f"{name} is kept by key; use upsert")
        if not table.has_label(label):
            _stage_write(
                table, table.next_write("append", label, last_day), df
            ).commit()

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys, unless this label is already committed.

        Keys in `removed` are deleted unless they also appear in `df`. Only the deltas are written and later
        compacted together, so the cost scales with the size of the changes. Only `compact` rewrites the full table.
        """
        table = self._writable(name)
        if table.has_label(label):
            return
        changes_df = df.select("*", *named_exprs(_removed="false"))
        if removed is not None:
            changes_df = union_all(
                [changes_df, removed.select(*keys, *named_exprs(_removed="true"))]
            )
        _stage_write(
            table, table.next_write("upsert", label), changes_df, keys
        ).commit()
        while to_compact := _select_writes_to_compact(
            (table := self._table(name)).live
        ):
            compacted_df = _merge_layers_by_key(
                [self._scan([write], changes_df.schema) for write in to_compact], keys
            )
            _stage_write(
                table,
                table.next_write("upsert", None, to_compact[0].since),
                compacted_df,
                keys,
            ).commit()

    def compact(self, name: str) -> None:
        """Rewrite a table as a single full snapshot if it has accumulated appends or upserts."""
        first_write, *later_writes = self._live(name)
        if later_writes or first_write.mode == "upsert":
            self.replace(name, self.read(name))

    def _table(self, name: str) -> TableFolder:
        return TableFolder(self._files, f"{self.root}/{name}")

    def _writable(self, name: str) -> TableFolder:
        if name in self._sources:
            raise ValueError(f"{name} is a source and cannot be written")
        return self._table(name)

    def _live(self, name: str) -> list[WriteAttempt]:
        if writes := self._table(name).live:
            return writes
        raise TableNotBuiltError(f"{self.root} has no table {name}")

    def _read(
        self, name: str, writes: Sequence[WriteAttempt], from_day: date = date.min
    ) -> DataFrame:
        metadata = self._table(name).details(writes[-1])
        schema = StructType.fromJson(metadata["schema"])
        base_writes = [
            write
            for write in writes
            if write.mode != "upsert" and write.last_day >= from_day
        ]
        base_df = self._scan(base_writes, schema)
        if upsert_dfs := [
            self._scan([write], schema) for write in writes if write.mode == "upsert"
        ]:
            unchanged_df = (
                anti_join(base_df, union_all(upsert_dfs), metadata["keys"])
                if base_writes
                else base_df
            )
            merged_df = unchanged_df.unionByName(
                _merge_layers_by_key(upsert_dfs, metadata["keys"])
            )
            return merged_df.filter("_removed IS NOT TRUE").drop("_removed")
        return base_df

    def _scan(self, writes: Sequence[WriteAttempt], schema: StructType) -> DataFrame:
        if not writes:
            return create_local_df(self.spark, [], schema.toNullable())
        return self.spark.read.schema(schema).parquet(
            *(write.folder for write in writes)
        )


def _stage_write(
    table: TableFolder,
    write: WriteAttempt,
    df: DataFrame,
    keys: Sequence[str] = (),
    partition_by: str | None = None,
) -> StagedWrite:
    df.write.options(**DENSE_PARQUET_OPTIONS).parquet(
        write.folder, partitionBy=partition_by
    )
    return StagedWrite(
        table, write, {"keys": list(keys), "schema": df.schema.jsonValue()}
    )


def _merge_layers_by_key(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest layer that contains that key."""

    def merge_pair(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
        return null_safe_join(
            older_df, newer_df.select(*keys), keys, "left_anti"
        ).unionByName(newer_df)

    return reduce(merge_pair, layers)


def _select_writes_to_compact(
    live_writes: Sequence[WriteAttempt],
) -> Sequence[WriteAttempt]:
    """Return the latest upserts if enough of them are in the same tier, i.e. cover the same number of writes."""
    latest_upserts = [write for write in live_writes if write.mode == "upsert"][
        -UPSERTS_PER_COMPACTION:
    ]
    spans = [write.number - write.since for write in latest_upserts]
    return (
        latest_upserts
        if len(latest_upserts) == UPSERTS_PER_COMPACTION and spans[0] <= spans[-1]
        else []
    )
