"""Read and parse archived JSON result files from check runs, one document per row."""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.functions.sql import named_exprs

# Parse numbers as VARIANT and metadata as a JSON string, so that a single type mismatch does not
# mark the whole document as corrupt.
_DOCUMENT_FIELDS = """
    metadata: STRING,
    results: ARRAY<STRUCT<
        unique_id: STRING, status: STRING, failures: VARIANT, execution_time: VARIANT, message: STRING
    >>
"""


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `*.json` files under a folder as `file_path`, `stored_at` and `body`."""
    text_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS stored_at",
        "value AS body",
    )


def parse_archived_checks(files_df: DataFrame) -> DataFrame:
    """Return one row per check in each valid document, with its `position` in the results array."""
    results_df = (
        _documents(files_df)
        .filter("readable")
        .selectExpr("* EXCEPT (results)", "posexplode(results)")
    )
    failures_expr = _cast_json_number("col.failures", "DECIMAL(38, 18)")
    return results_df.filter("startswith(col.unique_id, 'test.')").select(
        "file_path",
        "stored_at",
        "invocation_id",
        *named_exprs(
            position="pos",
            check_name="substring_index(col.unique_id, '.', -1)",
            status="coalesce(col.status, 'unknown')",
            failures=f"IF({failures_expr} % 1 = 0, try_cast({failures_expr} AS BIGINT), NULL)",
            execution_time=_cast_json_number("col.execution_time", "DOUBLE"),
            message="col.message",
        ),
    )


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose body is not a single complete JSON object with an array of objects under `results`."""
    return _documents(files_df).filter("NOT readable").select(*files_df.columns)


def failed_checks(files_df: DataFrame) -> DataFrame:
    """Return every archived check that did not pass."""
    failed_df = parse_archived_checks(files_df).filter("status != 'pass'")
    outcome_cols = named_exprs(status="upper(status)", failures="coalesce(failures, 0)")
    return failed_df.select("file_path", "invocation_id", "check_name", *outcome_cols)


def _documents(files_df: DataFrame) -> DataFrame:
    # The parser ignores content after the first value. To detect it, wrap the body in an array followed by a sentinel:
    # the body's own hash, which it cannot forge. The array has exactly these two entries only if the body is one value.
    envelope_expr = f"""from_json(
        concat('{{"entries":[', body, ',{{"seal":"', md5(body), '"}}]}}'),
        'entries ARRAY<STRUCT<{_DOCUMENT_FIELDS}, seal: STRING>>, broken STRING',
        map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken')
    )"""
    is_well_formed = "broken IS NULL AND array_size(entries) = 2 AND get(entries, 1).seal = md5(body)"
    is_valid = (
        f"{is_well_formed} AND array_size(array_compact(results)) = array_size(results)"
    )
    # The generator blocks predicate pushdown, which would re-parse the body for each downstream filter.
    return files_df.selectExpr("*", f"inline_outer(array({envelope_expr}))").select(
        *files_df.columns,
        *named_exprs(
            invocation_id="from_json(get(entries, 0).metadata, 'invocation_id STRING').invocation_id",
            results="get(entries, 0).results",
            readable=f"coalesce({is_valid}, false)",
        ),
    )


def _cast_json_number(variant: str, data_type: str) -> str:
    """Build a SQL expression that casts a JSON number to `data_type` and returns null for any other JSON value."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS {data_type}))"
