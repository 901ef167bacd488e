"""End-to-end CLI tests, from request ingestion to export."""

import json
import zlib

import pyarrow.parquet as pq
import pytest

from tests.support import make_event, make_message, make_request, write_parquet
from watchtally import schemas
from watchtally.cli import main
from watchtally.plans.catalog import QUERIES


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a command on the test warehouse and returns its stdout lines."""

    def run_command(command: str, *arguments, status: int = 0) -> list[str]:
        assert (
            main([command, str(tmp_path / "warehouse"), *map(str, arguments)]) == status
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def test_lists_queries_and_saves_query_output(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "recent_events", awkward_dir, "--out", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").num_rows == 10


def test_query_accepts_parameter_overrides(spark, awkward_dir, capsys):
    main(["query", "daily_metrics_one_day", awkward_dir, "--set", "day", "2024-02-29"])
    assert "2024-02-29" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="day"):
        main(["query", "daily_metrics_one_day", awkward_dir, "--set", "spark", "1"])


def test_pipeline_runs_from_intake_to_export(run, tmp_path):
    requests_path = tmp_path / "requests.parquet"
    write_parquet(
        requests_path,
        [make_request(1), make_request(2, event_id="test_event_1")],
        schemas.REQUEST,
    )
    assert run("intake", requests_path, "--batch", 0) == []
    assert run("intake", requests_path, "--batch", 0) == [
        "batch 0 has been taken in before"
    ]
    assert json.loads(*run("load"))["appended"] == 2
    assert json.loads(*run("replay-dead-letters")) == {"recovered": 0}
    assert json.loads(*run("purge"))["deleted"] == 1

    report = json.loads(*run("recompute", "--date", "2025-03-01"))
    assert (report["metric_date"], report["records"], report["dau"]) == (
        "2025-03-01",
        1,
        1,
    )
    assert report["duration"] > 0
    assert "|      e1|" in run("sql", "SELECT event_id FROM events")
    assert any(
        "test_event_1" in line for line in run("show", "events", "--snapshot", 2)
    )

    run("compact")
    assert any("/events/" in path for path in run("unused", "--keep", 1))
    run("export", "metrics", tmp_path / "listing")
    assert "top_movie_views:m" in next(tmp_path.glob("listing/*.json")).read_text()


def test_exits_nonzero_when_a_date_fails_to_publish(run, tmp_path):
    events = [make_event("u", "VIEW_STARTED", "2025-03-02", "x" * 113)]
    write_parquet(tmp_path / "raw_events.parquet", events, schemas.RAW_EVENT)
    run("import", tmp_path)
    report = map(json.loads, run("backfill", "2025-03-01", "2025-03-02", status=1))
    assert [line["outcome"] for line in report] == ["published", "failed"]
    assert len(run("publish", status=1)) == 2
    assert json.loads(*run("yesterday"))["records"] == 0


def test_repartitions_and_loads_topic_then_purges_test_events(run, tmp_path):
    event = make_event("a", "LIKED", "2025-01-15", event_id="test_event_1")
    write_parquet(
        tmp_path / "old.parquet", [make_message(0, 7, event)], schemas.TOPIC_MESSAGE
    )
    run(
        "repartition",
        tmp_path / "old.parquet",
        "--partitions",
        10,
        "--key-hash",
        "crc32",
    )
    assert json.loads(*run("load"))["partition_id"] == zlib.crc32(b"a") % 10
    purge_report, recompute_report = map(json.loads, run("purge", "--republish"))
    assert (
        purge_report["deleted"],
        recompute_report["metric_date"],
        recompute_report["dau"],
    ) == (1, "2025-01-15", 0)


def test_streaming_job_reads_events_from_topic_messages(run, tmp_path):
    (tmp_path / "topic").mkdir()
    messages = [
        make_message(0, 0, make_event("viewer", "VIEW_PAUSED", 5)),
        make_message(0, 1, None),
    ]
    write_parquet(tmp_path / "topic" / "0.parquet", messages, schemas.TOPIC_MESSAGE)
    run("stream", "resume-positions", "--folder", tmp_path / "topic")
    assert any("viewer" in line for line in run("show", "resume_positions"))


@pytest.mark.parametrize("arguments", [[], ["--date", "2025-3-1"]])
def test_recompute_requires_valid_date(tmp_path, arguments):
    with pytest.raises(SystemExit):
        main(["recompute", str(tmp_path), *arguments])
