"""Declared schemas for all input tables and logs. Timestamps are in UTC."""

from collections.abc import Mapping

from trackwarden.functions.sql import quoted

# Fields delivered by suppliers, in CSV column order.
SOURCE_COLUMNS = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "genre": "string",
    "release_date": "string",
    "country": "string",
    "label": "string",
    "explicit": "int",
    "energy": "double",
    "danceability": "double",
    "instrumentalness": "double",
    "tempo": "double",
    "loudness": "double",
    "duration_ms": "bigint",
    "musical_key": "int",
    "musical_mode": "int",
    "popularity": "double",
    "stream_count": "bigint",
}

RAW_COLUMNS = {**SOURCE_COLUMNS, "loaded_at": "timestamp", "source_file": "string"}

# Failure counts are 64-bit because a large catalogue exceeds 2^31 rows; 32-bit logs are widened on read.
TABLES = {
    "tracks_raw": RAW_COLUMNS,
    "track_reloads": {**RAW_COLUMNS, "batch_no": "int"},
    "track_csv_lines": {
        "source_file": "string",
        "line_no": "bigint",
        "line": "string",
        "delivered_at": "timestamp",
    },
    "track_exports": {"source_file": "string", "body": "string"},
    "valid_countries": {
        "country_code": "string",
        "country_name": "string",
        "region": "string",
    },
    "valid_genres": {"genre_name": "string", "genre_category": "string"},
    "check_rules": {
        "rule_id": "bigint",
        "table_name": "string",
        "column_name": "string",
        "kind": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
        "only_explicit": "int",
        "severity": "string",
    },
    "metric_history": {
        "id": "bigint",
        "run_id": "string",
        "run_timestamp": "timestamp",
        "dimension": "string",
        "table_name": "string",
        "column_name": "string",
        "metric_name": "string",
        "metric_value": "double",
        "threshold_value": "double",
        "passed": "boolean",
        "error_message": "string",
        "row_count": "int",
        "created_at": "timestamp",
    },
    "check_history": {
        "id": "bigint",
        "test_name": "string",
        "test_type": "string",
        "model_name": "string",
        "status": "string",
        "execution_time_seconds": "double",
        "rows_affected": "bigint",
        "message": "string",
        "run_id": "string",
        "invocation_id": "string",
        "created_at": "timestamp",
    },
    "run_results": {"file_path": "string", "stored_at": "timestamp", "body": "string"},
    "sla_history": {
        "id": "bigint",
        "job_name": "string",
        "expected_completion_time": "string",
        "actual_completion_time": "timestamp",
        "sla_met": "boolean",
        "run_id": "string",
        "created_at": "timestamp",
    },
    "anomaly_log": {
        "id": "bigint",
        "detected_at": "timestamp",
        "anomaly_type": "string",
        "table_name": "string",
        "column_name": "string",
        "record_identifier": "string",
        "expected_value": "double",
        "actual_value": "double",
        "deviation_percent": "double",
        "severity": "string",
        "resolved": "boolean",
        "resolved_at": "timestamp",
        "notes": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
