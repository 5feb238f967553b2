"""Ad hoc SQL queries against a built warehouse."""

from pyspark.sql import DataFrame

from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.rules import RULES_STORE
from trackwarden.functions.sql import quoted
from trackwarden.operators.frames import create_local_df
from trackwarden.plans.layers import model_names, read_models
from trackwarden.storage.warehouse import Warehouse

FAILURES_VIEW = "failure_summary"


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List every relation available to `run_sql` with its kind: a table, a view or a check's failed records."""
    stored_tables = warehouse.tables()
    models = [
        (name, "table" if name in stored_tables else "view")
        for name in [*model_names(warehouse), FAILURES_VIEW]
    ]
    failure_tables = [(name, "failures") for name in _read_failure_tables(warehouse)]
    return create_local_df(
        warehouse.spark, [*models, *failure_tables], "table_name string, kind string"
    )


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL against the models, `failure_summary` and the failed records of each failing check or rule.

    All are registered as temporary views in the session. Check names must be quoted with backticks.
    """
    views = {
        **read_models(warehouse),
        FAILURES_VIEW: FailureStore(warehouse).summary(),
        **_read_failure_tables(warehouse),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(quoted(name))
    return warehouse.spark.sql(statement)


def _read_failure_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return (
        FailureStore(warehouse).tables() | FailureStore(warehouse, RULES_STORE).tables()
    )
