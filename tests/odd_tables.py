"""Generate small synthetic input tables consisting mostly of edge-case values.

Values are sampled from short lists to produce duplicate keys, tied scores and exact boundary values.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from trackwarden.sources.schemas import SOURCE_COLUMNS

START = datetime(2025, 11, 20)

_FEATURES = [
    None,
    nan,
    inf,
    -0.0,
    -0.0001,
    0.00005,
    0.12345,
    0.2,
    0.3,
    0.33,
    0.4,
    0.5,
    0.6,
    0.66,
    0.7,
    0.8,
    1.0,
]
_FEATURES += [1.00004, 1.00005, 9.99994, 9.99995, 55.0]

_TRACKS = {
    "track_id": [None, "", " T1", *(f"T{i}" for i in range(60)), *["hot"] * 25],
    "track_name": [
        None,
        "",
        " ",
        "Song",
        "song ",
        "SONG",
        "Song\t",
        "a-b",
        "a",
        "Été",
        "ÉTÉ",
        "歌",
        "😀",
        "～",
    ]
    + ["x" * 500, "x" * 501, "it's `${odd}` \\", *(f"Title {i}" for i in range(25))],
    "artist_name": [
        None,
        "",
        "_null_",
        "Ann",
        "ANN",
        " ann",
        "Ann;Ann",
        "Ann feat. Bob",
        "Bob FT Cy",
        "b-c",
        "c",
        ";",
    ]
    + [
        "Cy featuring Di;\tEd\n",
        "Di & Ed, Flo",
        "Gus (feat. Hal)",
        "Ida feat feat Jo",
        "Jo ft. feat. Kim",
        "y" * 1001,
    ],
    "album_name": [None, None, "", " ", "Album", "album", "_null_"],
    "genre": [None, "", "Pop", " pop", "rock", "jazz", "ёлка", *["pop"] * 5],
    "release_date": [
        None,
        "",
        "2020",
        "2014",
        "2026-01-01",
        "2015-01-01",
        "2025-12-31",
        "2020-02-30",
        "2020-13-01",
    ]
    + ["2020-00-10", "2023-06-15", "20-1-1", "2020\n", " 2020", "٢٠٢٠", "0099"],
    "country": [None, "", "XA", "XA", "XA ", "xb", "XB", "Nowhere"],
    "label": [None, "", " ", "Big", "Big", "big", "Small, Ltd."],
    "explicit": [None, 0, 1, 7],
    "energy": _FEATURES,
    "danceability": _FEATURES,
    "instrumentalness": _FEATURES,
    "tempo": [
        None,
        nan,
        -inf,
        0.0,
        39.995,
        40.0,
        79.999,
        80.0,
        120.0,
        120.005,
        160.0,
        250.0,
        250.005,
        9999.995,
    ],
    "loudness": [None, nan, -60.005, -60.0, -20.0, -12.0, -8.005, -5.0, 5.0, 1e300],
    "duration_ms": [None, -1, 180_000],
    "musical_key": [None, 0, 11],
    "musical_mode": [None, 0, 1],
    "popularity": [
        None,
        nan,
        inf,
        -3e9,
        -2147483648.0,
        -0.5,
        2.5,
        3.5,
        19.5,
        40.0,
        50.0,
        50.0,
        60.0,
        80.0,
        100.5,
    ]
    + [101.0, 2147483647.0],
    "stream_count": [
        None,
        -(2**63),
        -5,
        0,
        0,
        10,
        10,
        10,
        20,
        250,
        100_000,
        10**9,
        2**53 + 1,
        2**63 - 1,
    ],
    "loaded_at": [
        START + timedelta(hours=hours)
        for hours in (0, 4, 24, 48, 73.005, 121.005, 240, 264, 276, 300)
    ],
    "source_file": [
        "tracks.csv",
        "landing//x",
        *(f"landing/feed_{i}/day/tracks.csv" for i in range(25)),
    ],
    "batch_no": [1, 2, 30],
}

_CSV_TEXTS = [
    "",
    '""',
    "plain",
    " spaced ",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "back\\slash",
    "歌",
    "#",
    "mid\rdle",
]
_CSV_INTEGERS = ["", "0", "-7", '"12"', "007"]
_CSV_DOUBLES = [*_CSV_INTEGERS, "0.5", "-1.25e-3", "1E+2"]
_MALFORMED_CSV_FIELDS = [
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    "a,b",
    "+1",
    " 1",
    "1.",
    ".5",
    "NaN",
    "1e999",
    "1d",
    "٣",
    "1.0",
]
_MALFORMED_CSV_FIELDS += ["2147483648", "9223372036854775807", "9223372036854775808"]

_TIMES = [
    START + timedelta(hours=hours)
    for hours in (*range(0, 60, 4), 3.99, 100, 101, 200, 230)
]

_METRICS = {
    "run_id": [f"run {i}" for i in range(25)],
    "run_timestamp": _TIMES,
    "dimension": ["Completeness", "Completeness", "Accuracy", "Timeliness"],
    "table_name": ["a.fct_tracks", "a.fct_tracks", "b.fct_tracks", ""],
    "metric_name": ["genre_ratio", "duplicate_ratio", "total_rows", "duration"],
    "metric_value": [
        None,
        nan,
        inf,
        -0.00004,
        0.0,
        0.1,
        0.10005,
        0.5,
        0.81,
        0.89995,
        0.9,
        0.99,
        1.0,
        1.1,
        12345.6,
    ],
    "threshold_value": [None, None, 0.0, 0.95, 48.0],
    "passed": [True, False],
    "created_at": _TIMES,
}

_CHECKS = {
    "test_name": [
        "source_not_null_a",
        "unique_b",
        "accepted_values",
        "relationships",
        "expect_unique",
        "NOT_NULL",
    ],
    "test_type": ["generic"],
    "model_name": [None, "a.model", "a.model", "b.model"],
    "status": ["pass", "pass", "pass", "warn", "fail", "error", "skipped", "PASS"],
    "execution_time_seconds": [None, nan, inf, -1.0, 0.0, 0.05, 0.051, 0.052, 3.0],
    "rows_affected": [None, -1, 0, 3, 900],
    "run_id": [None, *(f"run {i}" for i in range(20))],
    "invocation_id": [None, "first", "second"],
    "created_at": [None, *_TIMES],
}

_RESULTS = {
    "unique_id": [
        None,
        "test.a.unique_b",
        "test.b.unique_b",
        "test.a.new",
        "test.",
        "model.a.unique_b",
        "Test.a.b",
    ],
    "status": [None, "pass", "fail", "warn", "Pass"],
    "failures": [None, 0, 4, 2.5, 2**40],
    "execution_time": [None, 1, 0.25],
}

_OBSERVATIONS = {
    "job_name": ["a", "a", "a", "b", *(f"rare {i}" for i in range(4))],
    "expected_completion_time": ["04:00:00", "03:59:30", "24:00:00", "4:00:00", ""],
    "actual_completion_time": [None, *_TIMES],
    "sla_met": [None, True, False, False],
    "created_at": _TIMES,
}

_ANOMALIES = {
    "detected_at": [None, *_TIMES[:3]],
    "anomaly_type": ["sudden_change", "sudden_change", "outlier"],
    "table_name": ["track_reloads", "track_reloads", "tracks_raw"],
    "column_name": [None, "stream_count", "stream_count"],
    "record_identifier": [None, "hot", "T1", "T2"],
    "expected_value": [None, 1.0],
    "severity": [None, "unrated", "high"],
    "resolved": [None, True, False],
    "resolved_at": [None, *_TIMES[:4]],
}

_RULES = {
    "table_name": [
        "tracks_raw",
        "tracks_raw",
        "track_reloads",
        "track_reloads",
        "valid_genres",
    ],
    "column_name": [
        "genre",
        "track_name",
        "energy",
        "stream_count",
        "loaded_at",
        "batch_no",
        "Genre",
        "no`such",
    ],
    "kind": ["not_null", "unique", "between", "length", "accepted_values", "mean"],
    "min_value": [None, 0.0, 3.5],
    "max_value": [None, 1.0, 500.0],
    "allowed_values": [None, [], ["pop", None, "it's `${odd}` \\"]],
    "only_explicit": [None, None, 1, 5],
    "severity": [None, "error", "warn", "ERROR"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    tracks = _rows(rng, _TRACKS, 900)
    return {
        "tracks_raw": [
            *tracks,
            *tracks[:20],
            *[tracks[0] | {"track_name": "Copied"}] * 300,
        ],
        "track_reloads": [
            *_rows(rng, _TRACKS | {"label": ["New", "Big", "", None]}, 250),
            *tracks[:10],
        ],
        "track_csv_lines": list(_generate_csv_lines(rng)),
        "valid_countries": [
            {"country_code": "XA", "country_name": 'The "A", Isles', "region": "North"}
        ],
        "valid_genres": [
            {"genre_name": name, "genre_category": "Loud"}
            for name in ("pop", "ROCK", "Rock")
        ],
        "check_rules": _rows(rng, _RULES, 80, "rule_id"),
        "metric_history": _rows(rng, _METRICS, 600, "id"),
        "check_history": _rows(rng, _CHECKS, 400, "id"),
        "run_results": list(_generate_result_files(rng)),
        "sla_history": _rows(rng, _OBSERVATIONS, 60, "id"),
        "anomaly_log": _rows(rng, _ANOMALIES, 400, "id"),
    }


def _rows(
    rng: Random,
    choices: Mapping[str, Sequence],
    count: int,
    id_column: str | None = None,
) -> list[dict]:
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    ids = rng.sample(range(-count, 10 * count), count)
    return (
        [row | {id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]
        if id_column
        else rows
    )


def _generate_csv_lines(rng: Random) -> Iterator[dict]:
    header = ",".join(SOURCE_COLUMNS)
    values_by_type = {
        "string": _CSV_TEXTS,
        "int": _CSV_INTEGERS,
        "bigint": _CSV_INTEGERS,
        "double": _CSV_DOUBLES,
    }

    def generate_record() -> str:
        pools = [
            _MALFORMED_CSV_FIELDS if rng.random() < 0.03 else values_by_type[dtype]
            for dtype in SOURCE_COLUMNS.values()
        ]
        return ",".join(map(rng.choice, pools))

    for path, count in {
        "inbox/a b+%/tracks.csv": 300,
        "inbox/short.csv": 3,
        "inbox/bare.csv": 0,
    }.items():
        edge_case_lines = ["", header, "cut,off", " ", "," * 18] if count else []
        for line_no, line in enumerate(
            [header, *edge_case_lines, *(generate_record() for _ in range(count))],
            start=1,
        ):
            yield {
                "source_file": path,
                "line_no": line_no,
                "line": line,
                "delivered_at": START,
            }


def _generate_result_files(rng: Random) -> Iterator[dict]:
    def generate_document() -> dict:
        results = _rows(rng, _RESULTS, 6)
        results[0] = {
            name: value for name, value in results[0].items() if value is not None
        }
        return {
            "metadata": {
                "invocation_id": rng.choice([None, "first", "third", "fourth"])
            },
            "results": results,
        }

    valid = [
        json.dumps(generate_document(), indent=rng.choice([None, 2])) for _ in range(20)
    ]
    invalid = [
        "",
        "null",
        "{}",
        '{"results": []}',
        '{"results": null}',
        '{"results": 3}',
        valid[0][:-1],
        valid[0][:90],
    ]
    edge_cases = [
        valid[1],
        f"[{valid[2]}]",
        valid[3] + "x",
        json.dumps({"results": generate_document()["results"]}),
    ]
    for i, body in enumerate([*valid, *invalid, *edge_cases]):
        yield {
            "file_path": f"archive/{i}.json",
            "stored_at": rng.choice(_TIMES[:2]),
            "body": body,
        }
