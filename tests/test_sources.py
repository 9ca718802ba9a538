"""Test stream cuts, event streams and report file sources."""

import json

import pytest

from millrace.schemas import SAVED_CUT_SCHEMA
from millrace.sources.cuts import CutRange, StreamCut
from millrace.sources.report_files import (
    FILE_SAMPLE_SCHEMA,
    UNREADABLE_FILE_SCHEMA,
    load_report_files,
    read_report_files,
)
from millrace.sources.streams import EventStream
from millrace.storage.folders import ParquetFolder
from tests.support import (
    assert_same_rows,
    column,
    events,
    get_final_plan,
    collect_tuples,
)


@pytest.mark.parametrize("idle_segments", [0, 500])
def test_unlisted_segment_is_included_by_start_cut_and_excluded_by_end_cut(
    spark, idle_segments
):
    events_df = events(spark, ["a", "b", "c"], segment_id=0).union(
        events(spark, ["d"], segment_id=1)
    )
    cut = StreamCut({0: 1, **{segment: 5 for segment in range(10, 10 + idle_segments)}})
    assert column(CutRange(start=cut).select(events_df), "payload") == [
        b"b",
        b"c",
        b"d",
    ]
    assert column(CutRange(end=cut).select(events_df), "payload") == [b"a"]
    assert column(CutRange(cut, cut).select(events_df), "payload") == []


@pytest.mark.parametrize(
    "cuts",
    [
        CutRange(),
        CutRange(StreamCut({})),
        CutRange(StreamCut({3: -1}), StreamCut({0: 2**62})),
    ],
)
def test_cut_range_round_trips_through_json(cuts):
    assert CutRange.from_json(json.loads(json.dumps(cuts.to_json()))) == cuts


def test_create_initializes_empty_stream_and_is_idempotent(spark, tmp_path):
    stream = EventStream.named(spark, str(tmp_path), "plant/line-1")
    stream.create()
    assert (tmp_path / "plant" / "line-1").is_dir() and stream.tail() == StreamCut({})
    stream.append(events(spark, ["a", "b"], segment_id=4, first_offset=70), "first")
    stream.create()
    assert stream.tail() == StreamCut({4: 72})


def test_cut_filters_are_pushed_down_to_parquet_scan(spark, tmp_path):
    stream = EventStream(spark, str(tmp_path))
    stream.append(events(spark, ["a"]), "first")
    assert "LessThan(event_offset,9)" in get_final_plan(
        CutRange(end=StreamCut({0: 9, 1: 5})).select(stream.read())
    )


def test_offset_bounds_are_pushed_down_for_cuts_with_many_segments(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "9000"})
    stream = EventStream(spark, str(tmp_path))
    stream.append(events(spark, ["a"]), "first")
    start, end = (
        StreamCut({segment: base_offset + segment for segment in range(100)})
        for base_offset in (7, 200)
    )
    plan = get_final_plan(CutRange(start, end).select(stream.read()))
    assert (
        "GreaterThanOrEqual(event_offset,7)" in plan
        and "LessThan(event_offset,299)" in plan
    )


def test_saved_cut_distinguishes_empty_stream_from_unknown_cut_name(spark):
    saved_cuts_df = spark.createDataFrame(
        [("a", "first", 0, 5), ("b", "second", 0, 5)], SAVED_CUT_SCHEMA
    )
    assert (
        StreamCut.saved(saved_cuts_df, "b", "first")
        == StreamCut.saved(saved_cuts_df, "unused", "any")
        == StreamCut({})
    )
    with pytest.raises(LookupError, match="frist"):
        StreamCut.saved(saved_cuts_df, "b", "frist")


@pytest.mark.parametrize("name", ["", "../elsewhere", "a/b/c", "_hidden", "a/*"])
def test_invalid_stream_name_raises_value_error(spark, name):
    with pytest.raises(ValueError, match="scope/name"):
        EventStream.named(spark, "streams", name)


def test_unreadable_report_files_are_written_to_dead_letter_folder(spark, tmp_path):
    sample = {"MetricValue": "1.5", "Timestamp": "1970-01-01T00:00:01Z"}
    report = json.dumps(
        {"Id": "Poll", "ReportSequence": 7, "MetricValues": [sample, {}]}, indent=2
    )
    # The malformed files are synthetic test data.
    contents = {
        "one": report,
        "array": f"[{report}, {{}}, 5]",
        "none": "[]",
        "cut": report[:-5],
        "two": report * 2,
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_text(content)
    samples_folder = ParquetFolder(spark, f"{tmp_path}/samples", FILE_SAMPLE_SCHEMA)
    dead_letter_folder = ParquetFolder(
        spark, f"{tmp_path}/unreadable", UNREADABLE_FILE_SCHEMA
    )

    loaded_df = load_report_files(
        spark, f"{tmp_path}/in", samples_folder, dead_letter_folder, "load"
    )
    assert_same_rows(
        loaded_df.drop("path", "report_index", "remote_addr"),
        [("Poll", 7, 2, 1, 1000, 1000)] * 2 + [(None, None, 0, 0, None, None)],
    )
    assert samples_folder.read().count() == 4
    rejected_payloads = {
        path.rpartition("/")[2]: payload.decode()
        for path, _, payload in collect_tuples(dead_letter_folder.read())
    }
    assert rejected_payloads == {
        "array": "5",
        "cut": contents["cut"],
        "two": contents["two"],
    }


def test_malformed_report_does_not_affect_other_reports_in_file(spark, tmp_path):
    # The malformed report is synthetic test data.
    reports = [
        *['{"Id":"a,]\\"b"}'] * 50,
        '{"Id":"deep","x":' + "[" * 2000 + "]" * 2000 + "}",
        '{"Id":01}',
    ]
    (tmp_path / "reports.json").write_text(f"[{' , '.join(reports)}]\n")
    actual_df = read_report_files(spark, str(tmp_path)).select("report_id", "payload")
    assert_same_rows(
        actual_df, [('a,]"b', None)] * 50 + [("deep", None), (None, b'{"Id":01}')]
    )
