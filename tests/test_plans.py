"""Tests for the physical plan properties that let core queries scale to a large event store."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import get_executed_plan, append_events
from watchtally.operators import daily, intake, messages
from watchtally.plans.catalog import QUERIES
from watchtally.session import configured
from watchtally.sources.inputs import read_input
from watchtally.sources.scratch import materialise, staged
from watchtally.sources.tables import EVENTS

# The JVM does not JIT-compile methods above this size, so they run several times slower.
JIT_LIMIT_BYTES = 8_000


@pytest.mark.parametrize(
    "name, columns",
    [
        ("day_metrics", {"user_id", "event_type", "timestamp_ms", "progress_seconds"}),
        ("top_movies_daily", {"movie_id", "event_type", "timestamp_ms"}),
        ("retention_cohorts", {"user_id", "timestamp_ms"}),
        ("rolling_active_users", {"user_id", "timestamp_ms"}),
        ("approx_dau", {"user_id", "timestamp_ms", "device_type"}),
    ],
)
def test_plan_has_single_column_pruned_scan_and_no_join(
    spark, awkward_dir, name, columns
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert "partial_" in plan and "Join" not in plan and "Python" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, awkward_dir):
    top_movies_plan = get_executed_plan(QUERIES["top_movies_daily"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", top_movies_plan)
    recent_plan = get_executed_plan(QUERIES["recent_events"](spark, awkward_dir))
    assert (
        "TakeOrderedAndProject" in recent_plan
        and "rangepartitioning" not in recent_plan
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("lookup_event", "EqualTo(event_id,"),
        ("daily_metrics_one_day", "GreaterThanOrEqual(timestamp_ms,"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, awkward_dir, name, pushed):
    assert pushed in get_executed_plan(QUERIES[name](spark, awkward_dir))


def test_date_filter_prunes_month_and_day_partitions(warehouse, awkward_events):
    append_events(warehouse, awkward_events)
    with configured(warehouse.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            daily.day_metrics(warehouse.read(EVENTS), [date(2025, 3, 12)])
        )
    assert re.search(r"PartitionFilters: [^]]*202503", plan)
    assert re.search(r"PartitionFilters: [^]]*event_day#\d+ >= 2025-03-12", plan)


@pytest.mark.parametrize(
    "table, parse",
    [
        (
            "event_requests",
            lambda df: intake.filter_accepted(intake.validate_requests(df)),
        ),
        (
            "topic_messages",
            lambda df: messages.get_decoded_events(messages.decode_messages(df)),
        ),
    ],
)
def test_filters_do_not_reparse_json_and_codegen_fits_jit_limit(
    spark, awkward_dir, capsys, table, parse
):
    result_df = parse(read_input(spark, awkward_dir, table))
    # Expect one from_json for all payloads and one in the fallback branch for ambiguous payloads.
    assert get_executed_plan(result_df).count("from_json") == 2
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        checkpoint_dir.split(":")[-1].strip("/") in file for file in files
    )


def test_staging_cleanup_deletes_only_staged_files(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
        assert staging_dir.exists() and staged_df.count() == 3
    assert not staging_dir.exists() and materialised_df.count() == 3
