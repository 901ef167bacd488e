"""Tests for correctness and task balance when a hot key or duplicate row is a third of the data."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    EPOCH,
    assert_same_table,
    make_event,
    make_message,
    iso_to_ms,
    make_request,
    rows,
    run_sql,
    read_task_metrics,
    write_tables,
)
from watchtally.operators import playback, sessions, skew
from watchtally.plans import sql
from watchtally.plans.catalog import QUERIES
from watchtally.schemas import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES

EVENTS_PER_GROUP = 9_000

# Mimic a large dataset by scaling size thresholds down and disabling automatic broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def large_scale_spark(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


def make_skewed_events() -> list[dict]:
    """Build equal parts normal traffic, a hot user reusing an event ID, and one duplicated start."""
    rng = random.Random(11)
    start_ms = iso_to_ms("2025-03-01")

    def make_random_event(user: str, movie: str, **fields) -> dict:
        event_ms = (
            start_ms
            + rng.randrange(36 * 24 * 60) * 60_000
            + rng.choice([0, 0, 1, 59_999])
        )
        details = {
            "device_type": rng.choice(DEVICE_TYPES),
            "progress_seconds": rng.randrange(900),
        }
        return make_event(
            user, rng.choice(EVENT_TYPES), event_ms, movie, **details, **fields
        )

    events = [
        make_event("echo", "VIEW_STARTED", "2025-03-12T20:00", "hit", session_id="s0")
    ] * EVENTS_PER_GROUP
    for i in range(EVENTS_PER_GROUP):
        user, movie = rng.randrange(600), f"m{rng.randrange(90)}"
        events.append(make_random_event(f"u{user}", movie, session_id=f"s{user // 2}"))
        events.append(
            make_random_event("hot", "hit" if i % 8 else movie, event_id="reused")
        )
    rng.shuffle(events)
    return events


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, awkward_tables) -> str:
    events = make_skewed_events()
    requests = []
    messages = []
    for i, row in enumerate(events):
        sent_at = EPOCH + timedelta(milliseconds=row["timestamp_ms"])
        fields = {name: row[name] for name in EVENT_FIELDS} | {
            "timestamp": f"{sent_at.isoformat()}Z"
        }
        requests.append(make_request(i, sent_at.isoformat(), **fields))
        metadata = {"message_key": row["user_id"], "message_time": sent_at}
        messages.append(make_message(len(row["user_id"]) % 3, i * 500, row) | metadata)
    tables = {
        "raw_events": events,
        "event_requests": requests,
        "topic_messages": messages,
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), awkward_tables | tables)


@pytest.fixture(scope="module")
def results(request, spark, skewed_dir) -> dict:
    def run_query(name: str):
        spark.sparkContext.setLocalProperty("skewed.query", name)
        return QUERIES[name](large_scale_spark(spark), skewed_dir).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    query_names = [
        item.callspec.params["name"] for item in tests if "name" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def largest_tasks(results, spark, event_log_dir: Path) -> dict[str, int]:
    """Return the maximum number of shuffle records read by a single task, per query."""
    return {
        query: max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        for query, tasks in read_task_metrics(
            spark, event_log_dir, "skewed.query"
        ).items()
    }


@pytest.mark.parametrize("operator", [playback.transitions, sessions.session_summaries])
def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, event_log_dir, operator
):
    events = (
        large_scale_spark(spark)
        .range(60_000, numPartitions=6)
        .selectExpr(
            "md5(string(id)) AS event_id",
            "IF(id % 3 = 0, 'stuck', string(id)) AS user_id",
            "'m' AS movie_id",
            "'VIEW_PAUSED' AS event_type",
            "0L AS timestamp_ms",
            "'TV' AS device_type",
            "'s' AS session_id",
            "int(id) AS progress_seconds",
        )
    )
    spark.sparkContext.setLocalProperty("stuck.clock", operator.__name__)
    result = operator(events).collect()
    spark.sparkContext.setLocalProperty("stuck.clock", None)

    expected = [("stuck", "s", 20_000), ("VIEW_PAUSED", "VIEW_PAUSED", 19_999)]
    assert sum(row[:3] in expected for row in result) == 1
    tasks = read_task_metrics(spark, event_log_dir, "stuck.clock")[operator.__name__]
    shuffle_reads = [task["Shuffle Read Metrics"] for task in tasks]
    bytes_read = [metrics["Local Bytes Read"] for metrics in shuffle_reads]
    assert max(metrics["Total Records Read"] for metrics in shuffle_reads) < 10_000
    assert max(bytes_read) < sum(bytes_read) / 10


def test_prefilter_stays_selective_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 200)
    events = spark.range(50_000).selectExpr("id", "string(nullif(id, 0)) AS event_id")
    filtered_df = skew.prefilter_by_keys(
        events, events.filter("id % 25 = 0"), ["event_id"]
    )
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == events.columns
    assert sorted(n for n in ids if n % 25 == 0) == list(range(0, 50_000, 25))
    assert len(ids) < 2_050


def test_candidate_flag_is_false_for_empty_key_set(spark):
    flagged_df = skew.with_candidate_flag(spark.range(2), spark.range(0), ["id"])
    assert rows(flagged_df) == [(0, False), (1, False)]


@pytest.mark.parametrize(
    "query", ["playback_sequence_audit", "played_time_by_day", "session_summaries"]
)
def test_hot_key_path_matches_reference_sql_on_edge_cases(
    spark, awkward_dir, monkeypatch, query
):
    for limit in ("HOT_KEY_ROWS", "MAX_HOT_KEYS", "MAX_ORDINARY_ROWS"):
        monkeypatch.setattr(skew, limit, 1)
    expected = run_sql(awkward_dir, sql.load_query_sql(query))
    assert_same_table(QUERIES[query](spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "listed, ordinary_rows, hot_keys",
    [(5, 100_000, {0, 1}), (1, 100_000, {0}), (1, 5_000, {0, 1, 2, 3})],
    ids=["all-listed", "list-full", "list-full-of-huge-keys"],
)
def test_split_hot_keys_preserves_all_rows_with_disjoint_keys(
    spark, monkeypatch, listed, ordinary_rows, hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed)
    monkeypatch.setattr(skew, "MAX_ORDINARY_ROWS", ordinary_rows)
    key_counts = {0: 20_000, 1: 10_000, 2: 50, 3: 50}
    skewed_df = spark.range(30_100).selectExpr(
        "IF(id < 30000, id DIV 20000, 2 + id % 2) AS key"
    )
    splits = skew.split_hot_keys(skewed_df, ["key"])
    ordinary, hot = (dict(rows(df.groupBy("key").count())) for df in splits)
    assert (
        ordinary | hot == key_counts
        and set(hot) == hot_keys == key_counts.keys() - ordinary.keys()
    )
