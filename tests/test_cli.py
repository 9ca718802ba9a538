"""Tests for the CLI commands, run in the shared test SparkSession. All events are synthetic."""

import json
import shlex

import pytest

from millrace import schemas
from millrace.cli import build_parser
from millrace.sinks.points import LineFileSink
from millrace.sources.streams import EventStream
from tests.support import DATABASE_URL, START_MS, column, events, collect_tuples

EVENT = {
    "t": START_MS,
    "id": "d",
    "value": 21.9,
    "MetricValues": [{"MetricValue": "1", "Timestamp": "2025-03-27T00:00:00Z"}],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `{job}` to the options for backfilling three identical events."""
    EventStream.named(spark, str(tmp_path), "plant/line").append(
        events(spark, [json.dumps(EVENT)] * 3), "first"
    )
    stream_args = f"--streams {tmp_path} --stream plant/line"
    job_args = f"{stream_args} --no-start-at-tail --end-at-tail --checkpoint {tmp_path}/checkpoint"

    def run_command(command):
        args = build_parser().parse_args(
            shlex.split(command.format(stream=stream_args, job=job_args, here=tmp_path))
        )
        args.run(spark, args)

    return run_command


def test_points_starts_from_cut_and_writes_tap(spark, run, tmp_path):
    run(
        "points {job} --start-cut 0:2 --target {here}/lines --quarantine {here}/bad --tap {here}/tap"
    )
    lines_df = LineFileSink(spark, f"{tmp_path}/lines").read()
    assert column(lines_df, "line_text") == [f"plant/line,id=d value=21.9 {START_MS}"]
    assert spark.read.parquet(f"{tmp_path}/tap").count() == 1


@pytest.mark.parametrize(
    "line", ["points {job} --sink index --target x --quarantine y", "points --target x"]
)
def test_rejects_unsupported_sink_or_missing_stream_name(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_documents_requires_index_mapping(spark, run, table_name):
    command = f"documents {{job}} --table {table_name} --quarantine {{here}}/bad --delete-index"
    with pytest.raises(LookupError, match="No mapping"):
        run(f"{command} --type unknown")
    run(command)
    run(f"compact-index --table {table_name}")
    assert column(spark.table(table_name), "id") == ["d"] * 3


def test_compact_deduplicates_ingested_reports(run, table_name, capsys):
    run(f"reports {{job}} --table {table_name} --quarantine {{here}}/bad")
    run(f"compact --table {table_name}")
    assert capsys.readouterr().out == "2025-03-27: 3 -> 1 rows, 1 -> 1 files\n"


def test_copy_from_saved_cut_creates_readable_stream(spark, run, tmp_path, capsys):
    spark.createDataFrame(
        [("plant/line", "monday", 0, 1)], schemas.SAVED_CUT_SCHEMA
    ).write.parquet(f"{tmp_path}/cuts")
    with pytest.raises(LookupError, match="tuesday"):
        run("copy {job} --to archive --cuts {here}/cuts --start-cut tuesday")
    run("copy {job} --to archive --cuts {here}/cuts --start-cut monday")
    run("tail --streams {here} --stream archive")
    assert capsys.readouterr().out == "0:3\n"
    assert column(EventStream(spark, f"{tmp_path}/archive").read(), "event_offset") == [
        1,
        2,
    ]


def test_point_store_backup_expire_and_restore(spark, run, table_name):
    run(f"point-store {{job}} --table {table_name} --quarantine {{here}}/bad")
    assert spark.table(table_name).count() == 1
    run(f"backup --table {table_name} --backups {table_name}_backups --now 2025-03-28")
    run(f"expire --table {table_name} --days 1 --now 2025-03-28T00:00:01")
    assert spark.table(table_name).isEmpty()
    run(f"restore --backups {table_name}_backups --table {table_name}_restored")
    assert column(spark.table(f"{table_name}_restored"), "backup_name") == [
        "20250328000000"
    ]


def test_live_populates_latest_documents_table(spark, run, table_name):
    run(
        f"live latest-documents {{here}}/plant/line --table {table_name} --checkpoint {{here}}/c --catch-up"
    )
    assert column(spark.table(table_name), "event_offset") == [2]


def test_reading_store_quarantines_events_with_missing_key(
    spark, run, table_name, tmp_path
):
    run(f"reading-store {{job}} --table {table_name} --quarantine {{here}}/bad")
    assert (
        spark.table(table_name).count(),
        spark.read.parquet(f"{tmp_path}/bad").count(),
    ) == (0, 3)


def test_reconcile_detects_events_skipped_by_start_cut(
    spark, run, table_name, tmp_path
):
    table_args = f"--database '{DATABASE_URL}' --table {table_name}"
    run(f"readings {{job}} --start-cut 0:1 {table_args}")
    run(f"reconcile {{stream}} {table_args} --output {{here}}/differences")
    diff_df = spark.read.parquet(f"{tmp_path}/differences")
    assert collect_tuples(
        diff_df.select("expected_count", "stored_count", "verdict")
    ) == [(3, 2, "missing")]


def test_report_files_loads_json_array(spark, run, tmp_path, capsys):
    (tmp_path / "report.json").write_text(json.dumps([EVENT, EVENT], indent=2))
    run(
        "report-files {here}/report.json --load-id one --samples {here}/samples --quarantine {here}/bad"
    )
    assert capsys.readouterr().out == "2 reports\n"
    assert column(spark.read.parquet(f"{tmp_path}/samples"), "metric_value") == [1, 1]


def test_query_validates_arguments_and_writes_result(spark, run, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="it takes: now"):
        run(f"query latest_metrics --data {sample_dir} --set then=2025-03-27")
    run(
        f"query latest_metrics --data {sample_dir} --set now=2025-03-27 --output {{here}}/result"
    )
    times_df = spark.read.parquet(f"{tmp_path}/result").selectExpr(
        "unix_millis(sample_ts) + age_ms AS now_ms"
    )
    assert set(column(times_df, "now_ms")) == {START_MS}
