"""Readers for input tables stored at `<data_dir>/<name>.parquet`, as either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.sources.schemas import TABLES, to_ddl

LOOKUPS = ("valid_countries", "valid_genres")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the named table's declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, or a single file, with the named table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file path but accepts a glob matching only that path.
    parent, _, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{basename}}}" if parent else path)


def read_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the manually maintained lookup tables at `<folder>/<name>.csv`. Fail on a bad header or malformed row."""
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return {
        name: spark.read.csv(f"{folder}/{name}.csv", to_ddl(TABLES[name]), **options)
        for name in LOOKUPS
    }


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
