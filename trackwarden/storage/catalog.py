"""Register warehouse tables and their statistics in the Spark catalog for SQL clients."""

from trackwarden.functions.sql import literal, quoted
from trackwarden.storage.table_folder import digest
from trackwarden.storage.warehouse import Warehouse


def refresh_statistics(
    warehouse: Warehouse, name: str, partition_by: str | None = None
) -> str:
    """Register a table's latest snapshot in the catalog, compute its statistics and return its qualified name.

    Each warehouse has its own database. The tables are external, so dropping one does not delete its files.
    """
    spark = warehouse.spark
    location = warehouse.location(name)
    root = location.rsplit("/", 2)[0]
    database = f"trackwarden_{digest(root)}"
    qualified_name = f"{database}.{quoted(name)}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(f'{root}/_catalog')}"
    )
    schema_ddl = warehouse.read(name).schema.toDDL()
    partition_ddl = f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet {partition_ddl} LOCATION {literal(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)
    spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS")
    return qualified_name
