"""Tests for reading deliveries, exports, lookups and run result files. All malformed lines are synthetic."""

import gzip
import json
from datetime import datetime

import pytest

from tests.support import (
    collect_by_key,
    to_csv_text,
    make_table_df,
    collect_records,
    stopping_at,
    track,
    values,
)
from trackwarden.config import DEFAULT_RUN, Run
from trackwarden.errors import InvalidInputError
from trackwarden.operators.frames import create_local_df
from trackwarden.sources import deliveries, run_results
from trackwarden.sources.exports import (
    FAILED_EXPORTS_TABLE,
    SHORT_NAMES,
    export_outcomes,
    load_exports,
)
from trackwarden.sources.schemas import RAW_COLUMNS, SOURCE_COLUMNS
from trackwarden.sources.tables import read_lookups
from trackwarden.storage.warehouse import Warehouse

NOON = datetime(2025, 12, 1, 12)
NOON_RUN = Run("noon", NOON)


def line(**fields: str) -> str:
    """Build a CSV line for a track, inserting the given field overrides without quoting or escaping."""
    return ",".join(str(track(**fields)[name]) for name in SOURCE_COLUMNS)


def make_csv_lines_df(spark, *lines: str):
    numbered_lines = enumerate([",".join(SOURCE_COLUMNS), *lines], start=1)
    rows = [
        {"source_file": "a.csv", "line_no": line_no, "line": text, "delivered_at": NOON}
        for line_no, text in numbered_lines
    ]
    return make_table_df(spark, "track_csv_lines", rows)


def inbox(tmp_path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(tmp_path / "inbox")


@pytest.fixture
def small_splits(spark, tmp_path) -> Warehouse:
    """Return a warehouse whose session reads even small files as many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return Warehouse(session, str(tmp_path / "warehouse"))


class TestDeliveries:
    def test_files_round_trip_into_raw_table(self, warehouse, tmp_path):
        input_rows = [
            track(
                track_name=' a,"b" \\ ',
                album_name=None,
                energy=1e-5,
                stream_count=2**63 - 1,
            ),
            track(genre="歌"),
        ]
        input_dir = tmp_path / "in box"
        (input_dir / "feed 1+%").mkdir(parents=True)
        (input_dir / "feed 1+%" / "a.csv").write_text(
            to_csv_text(input_rows), newline="\r\n"
        )
        (input_dir / "notes.txt").write_text("not a delivery\nat all")

        raw_df = deliveries.load_delivery(warehouse, str(input_dir), NOON_RUN)
        load_metadata = {"loaded_at": NOON, "source_file": "feed 1+%/a.csv"}
        assert collect_records(raw_df.sort("line_no")) == [
            {name: row[name] for name in SOURCE_COLUMNS}
            | load_metadata
            | {"line_no": line_no}
            for line_no, row in enumerate(input_rows, start=2)
        ]
        assert warehouse.read(deliveries.QUARANTINE_TABLE).isEmpty()

    def test_numbers_lines_across_input_splits(self, small_splits, tmp_path):
        line_counts = {"long.csv": 2000, "short.csv": 9, "tiny.csv": 1}
        input_dir = inbox(
            tmp_path,
            {
                name: "\n".join(map(str, range(1, count + 1)))
                for name, count in line_counts.items()
            },
        )
        deliveries.load_delivery(small_splits, input_dir, NOON_RUN)
        lines = values(
            small_splits.read(deliveries.QUARANTINE_TABLE),
            "source_file",
            "line_no",
            "line",
        )
        assert lines == [
            (name, line_no, str(line_no))
            for name, count in line_counts.items()
            for line_no in range(2, count + 1)
        ]

    def test_manifest_maps_parts_to_source_file(self, spark, warehouse, tmp_path):
        input_dir = inbox(
            tmp_path,
            {
                "part-1": f"header\n{line(track_id='b')}\n",
                "part-2": f"{line(track_id='c')}\n",
            },
        )
        parts = [("part-1", "whole.csv", 1, NOON), ("part-2", "whole.csv", 3, NOON)]
        schema = (
            "path string, source_file string, first_line bigint, delivered_at timestamp"
        )
        manifest_df = create_local_df(spark, parts, schema)
        raw_df = deliveries.load_delivery(
            warehouse, input_dir, DEFAULT_RUN, manifest_df
        )
        lineage = values(raw_df, "source_file", "line_no", "track_id", "loaded_at")
        assert lineage == [("whole.csv", 2, "b", NOON), ("whole.csv", 3, "c", NOON)]

        with pytest.raises(Exception, match="stray is not in the manifest"):
            deliveries.load_delivery(
                warehouse, inbox(tmp_path, {"stray": "d\n"}), NOON_RUN, manifest_df
            )

    def test_loads_csv_files_regardless_of_name(self, warehouse, tmp_path):
        text = to_csv_text([track()])
        files = dict.fromkeys(
            ["a.csv", "C.CSV", "_d.csv", "_feed/x/.e.csv", "_day=1/f.csv"], text
        )
        files["b.csv.gz"] = gzip.compress(text.encode())
        input_dir = inbox(
            tmp_path, files | {"_SUCCESS": "", "_temporary/0/unfinished.csv": text}
        )
        assert values(
            deliveries.load_delivery(warehouse, input_dir, NOON_RUN), "source_file"
        ) == sorted(files)

    def test_unsupported_compression_error_includes_file_name(
        self, warehouse, tmp_path
    ):
        with pytest.raises(InvalidInputError, match=r"cannot unpack b\.csv\.zip"):
            deliveries.load_delivery(
                warehouse,
                inbox(tmp_path, {"a.csv": "header", "b.csv.zip": "PK"}),
                NOON_RUN,
            )

    @pytest.mark.parametrize(
        "files", [{}, {"notes.txt": "no tracks today"}, {"empty.csv": ""}]
    )
    def test_raises_when_directory_has_no_csv_data(self, warehouse, tmp_path, files):
        with pytest.raises(InvalidInputError, match="no CSV file"):
            deliveries.load_delivery(warehouse, inbox(tmp_path, files), NOON_RUN)

    def test_rejects_malformed_lines_with_reason(self, spark):
        expected_rejections = {
            "cut,off": ("bad_shape", None),
            line() + ",extra": ("bad_shape", None),
            line(track_name='stray"quote', tempo="fast"): ("bad_shape", None),
            line(track_name='"unclosed'): ("bad_shape", None),
            line(tempo="fast", stream_count="many"): ("bad_number", "tempo"),
            line(stream_count='"1,000"'): ("bad_number", "stream_count"),
            line(stream_count=str(2**63)): ("bad_number", "stream_count"),
            line(energy="1e999"): ("bad_number", "energy"),
            ",".join(SOURCE_COLUMNS): ("bad_number", "explicit"),
        }
        lines_df = make_csv_lines_df(spark, "", line(energy="55"), *expected_rejections)
        assert (
            collect_by_key(
                deliveries.rejected_lines(lines_df), "line", "reason", "column_name"
            )
            == expected_rejections
        )
        assert values(deliveries.loaded_tracks(lines_df), "line_no", "energy") == [
            (3, 55.0)
        ]

    def test_long_quoted_field_is_not_truncated(self, spark):
        lines_df = make_csv_lines_df(
            spark, line(artist_name='"' + 'a,""' * 200_000 + '"')
        )
        assert values(deliveries.loaded_tracks(lines_df), "artist_name") == [
            'a,"' * 200_000
        ]

    @pytest.mark.parametrize("load", [deliveries.load_delivery, load_exports])
    def test_interrupted_load_preserves_existing_raw_table(
        self, warehouse, tmp_path, load
    ):
        load(
            warehouse,
            inbox(tmp_path, {"a.csv": to_csv_text([track(track_id="old")])}),
            DEFAULT_RUN,
        )
        with stopping_at(deliveries.RAW_TABLE):
            load(
                warehouse,
                inbox(tmp_path, {"a.csv": to_csv_text([track(track_id="new")])}),
                DEFAULT_RUN,
            )
        assert values(warehouse.read(deliveries.RAW_TABLE), "track_id") == ["old"]

    def test_single_mismatched_value_widens_inferred_type(self, spark):
        valid_line = line(label="", popularity="50")
        drifted_line = line(
            label='""', popularity="50", duration_ms="1.5", tempo="fast"
        )
        inferred_df = deliveries.infer_schemas(
            make_csv_lines_df(spark, valid_line, ",".join(SOURCE_COLUMNS), drifted_line)
        )
        columns = collect_by_key(
            inferred_df, "column_name", "value_count", "inferred_type", "drifted"
        )
        assert columns["label"] == (0, "empty", False)
        assert columns["popularity"] == (2, "bigint", False)
        assert columns["duration_ms"] == (2, "double", True)
        assert columns["tempo"] == (2, "string", True)


class TestExports:
    def test_maps_columns_using_each_file_header(self, warehouse, tmp_path):
        input_row = track(
            track_name='a,"b" \\', album_name=None, musical_key=7, loaded_at=NOON
        )
        header = [
            "other",
            "key",
            "mode",
            *(name for name in reversed(SOURCE_COLUMNS) if "musical" not in name),
        ]
        files = {
            "_plain.CSV": "\ufeff\n\r\n"
            + to_csv_text([input_row]).replace("\n", "\r\n\n"),
            "short names.csv": to_csv_text(
                [input_row | {"other": "x", "key": 7, "mode": 1}], header
            ).rstrip(),
        }
        raw_df = load_exports(
            warehouse, inbox(tmp_path, files), NOON_RUN, aliases=SHORT_NAMES
        )
        assert raw_df.dtypes == list(RAW_COLUMNS.items())
        expected = [
            {name: input_row[name] for name in RAW_COLUMNS} | {"source_file": file}
            for file in files
        ]
        assert collect_records(raw_df.sort("source_file")) == expected

    def test_reads_multiline_records_across_input_splits(self, small_splits, tmp_path):
        titles = [
            f'{index}\n\n"a",\r\n' * (index % 4) + "end" for index in range(100)
        ] + ["x\n" * 4000]
        input_dir = inbox(
            tmp_path,
            {
                "long.csv": to_csv_text(
                    track(track_name=title, label="\n") for title in titles
                )
            },
        )
        assert values(
            load_exports(small_splits, input_dir, NOON_RUN), "track_name"
        ) == sorted(titles)

    def test_rejects_entire_file_and_reports_first_error(self, warehouse, tmp_path):
        header = ",".join(SOURCE_COLUMNS)
        valid_line = line()
        quote_error = "a stray or unclosed quote"
        bad_quote_line = line(track_name='stray"quote')
        expected_errors = {
            "": ("bad_header", None, "no header"),
            header.replace("tempo", "Tempo"): (
                "bad_header",
                1,
                "the header lacks tempo",
            ),
            f"\n{header},genre": ("bad_header", 2, "the header repeats genre"),
            f'{header},a"b': ("bad_header", 1, quote_error),
            f"{header}\n{valid_line}\n{valid_line},extra\ncut": (
                "bad_row",
                3,
                "20 fields instead of 19",
            ),
            f"{header}\n{bad_quote_line}\n{valid_line}\n{bad_quote_line}": (
                "bad_row",
                2,
                quote_error,
            ),
            f'{header}\n{valid_line}\n"unclosed\n{valid_line}': (
                "bad_row",
                3,
                quote_error,
            ),
            f"{header}\n{line(tempo='fast')}": (
                "bad_row",
                2,
                "an unreadable number in tempo",
            ),
        }
        files = {f"{index}.csv": text for index, text in enumerate(expected_errors)}
        load_exports(
            warehouse,
            inbox(
                tmp_path,
                files | {"bare.csv": header, "ok.csv": f"{header}\n{valid_line}"},
            ),
            NOON_RUN,
        )
        failures = collect_by_key(
            warehouse.read(FAILED_EXPORTS_TABLE),
            "source_file",
            "status",
            "line_no",
            "problem",
        )
        assert failures == {name: expected_errors[text] for name, text in files.items()}
        outcomes = collect_by_key(
            export_outcomes(warehouse), "source_file", "status", "track_id"
        )
        assert outcomes == {
            name: (error[0], None) for name, error in failures.items()
        } | {"ok.csv": ("loaded", "T1")}

    @pytest.mark.parametrize(
        ("text", "complaint"),
        [
            ("track_id", "b.csv, line 1: the header lacks"),
            (to_csv_text([track(tempo="fast")]), "b.csv, line 2"),
        ],
    )
    def test_stop_on_failure_aborts_entire_load(
        self, warehouse, tmp_path, text, complaint
    ):
        input_dir = inbox(tmp_path, {"a.csv": to_csv_text([track()]), "b.csv": text})
        with pytest.raises(InvalidInputError, match=complaint):
            load_exports(warehouse, input_dir, NOON_RUN, stop_on_failure=True)
        assert warehouse.tables() == []


def test_lookup_header_must_match_schema(spark, tmp_path):
    (tmp_path / "valid_countries.csv").write_text(
        'country_code,country_name,region\nNA,"The ""N"", Isles",South\n'
    )
    (tmp_path / "valid_genres.csv").write_text("genre_category,genre_name\nLoud,rock\n")
    lookups = read_lookups(spark, str(tmp_path))
    assert values(lookups["valid_countries"]) == [("NA", 'The "N", Isles', "South")]
    with pytest.raises(Exception, match="header does not conform"):
        lookups["valid_genres"].collect()


def test_malformed_result_file_is_rejected_entirely(spark):
    results = [
        {"unique_id": "test.feed.first", "status": "fail", "failures": 3},
        {"unique_id": "test.feed.second", "failures": "many"},
        {"unique_id": "test.feed.third", "status": "pass"},
        {"unique_id": "model.feed.fourth", "status": "error"},
    ]
    body = json.dumps(
        {"results": results, "metadata": {"invocation_id": "one"}}, indent=1
    )
    bodies = {
        "whole": body,
        "cut": body[:-5],
        "longer": body + "}",
        "list": f"[{body}]",
        "empty": "",
    }
    files_df = make_table_df(
        spark,
        "run_results",
        [{"file_path": path, "body": text} for path, text in bodies.items()],
    )
    assert values(run_results.failed_checks(files_df)) == [
        ("whole", "one", "first", "FAIL", 3),
        ("whole", "one", "second", "UNKNOWN", 0),
    ]
    assert values(run_results.find_unreadable_files(files_df), "file_path") == [
        "cut",
        "empty",
        "list",
        "longer",
    ]


def test_result_file_must_be_single_json_object_with_any_metadata(spark):
    results = '"results": [{"unique_id": "test.feed.t", "status": "fail"}]'
    expected_invocation_ids = {
        f'{{"metadata": {{"a": 1, "a": 2, "invocation_id": "one"}}, {results}}}': "one",
        f'{{"metadata": 5, "seal": [], {results}}}': None,
    }
    invalid_suffixes = [
        ',"x":1',
        ',"whole":true} junk',
        ',{"seal":"forged"}]} junk',
        ",{}",
    ]
    bodies = [
        *expected_invocation_ids,
        *(f"{{{results}}}{suffix}" for suffix in invalid_suffixes),
    ]
    files_df = make_table_df(
        spark, "run_results", [{"file_path": body, "body": body} for body in bodies]
    )
    assert (
        collect_by_key(
            run_results.failed_checks(files_df), "file_path", "invocation_id"
        )
        == expected_invocation_ids
    )
