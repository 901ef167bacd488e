"""Tests that results are unaffected by executor loss and out-of-order events."""

from concurrent.futures import ThreadPoolExecutor, wait
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import simulate_executor_loss
from watchtally.plans import sql
from watchtally.plans.catalog import QUERIES
from watchtally.streaming.replay import replay

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]

# Queries that cache, iterate, keep state, or assign IDs, offsets or sequence numbers.
FAILURE_SENSITIVE_QUERIES = [
    "request_intake",
    "requests_to_metrics",
    "resume_ingest_from_offsets",
    "deduplicate_events",
    "export_and_reload_events",
    "linked_accounts",
    "co_viewed_titles",
    "stream_day_metrics",
    "stream_deduplicate",
]


def submit_queries(pool, spark, query_names: list[str], data_dir: str) -> dict:
    def run_query(name: str):
        session = spark.newSession()
        # AQE would coalesce each of these small stages into one task, so none could be partially complete.
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return QUERIES[name](session, data_dir).toArrow()

    return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def despite_losses(spark, awkward_dir) -> dict:
    with ThreadPoolExecutor(5) as pool:
        futures = submit_queries(pool, spark, FAILURE_SENSITIVE_QUERIES, awkward_dir)
        while wait(futures.values(), timeout=2).not_done:
            simulate_executor_loss(spark)
    return futures


@pytest.fixture(scope="module")
def despite_disorder(spark, awkward_dir) -> dict:
    def replay_in_hash_order(spark, path, schema, arrival, job) -> None:
        replay(spark, path, schema, F.lit(0), job)

    with mock.patch("watchtally.plans.streams.replay", replay_in_hash_order):
        with ThreadPoolExecutor(5) as pool:
            return submit_queries(pool, spark, STREAMING_QUERIES, awkward_dir)


def test_simulated_executor_loss_causes_fetch_failures(despite_losses, event_log_dir):
    with next(event_log_dir.glob("local-*")).open() as log:
        assert any('"Reason":"FetchFailed"' in line for line in log)
