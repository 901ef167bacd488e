"""Tests for the Kafka and PostgreSQL connectors that need no broker or database server."""

from contextlib import nullcontext
from unittest import mock

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, make_request
from watchtally.operators import intake
from watchtally.schemas import REQUEST
from watchtally.sources import database, topic


def test_kafka_round_trip_preserves_key_value_timestamp_and_per_key_order(spark):
    requests = [
        make_request(
            i, user_id=f"ü{i % 5}", timestamp=f"2025-03-09T02:{59 - i}:00.123Z"
        )
        for i in range(30)
    ]
    messages = intake.to_topic_messages(
        intake.validate_requests(create_df(spark, requests, REQUEST))
    )
    # Simulate a broker, which stores bytes and assigns offsets in arrival order within a partition.
    broker_records = topic.to_kafka_records(messages).withColumns(
        {
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
            "offset": F.monotonically_increasing_id(),
        }
    )
    received = topic.from_kafka_records(broker_records)
    assert_same_rows(messages, received.drop("message_offset"))

    def collect_ordered_values(df):
        return (
            df.orderBy("message_key", "message_offset")
            .select("message_value")
            .collect()
        )

    assert collect_ordered_values(received) == collect_ordered_values(messages)


def test_upsert_updates_by_key_keeps_unmatched_rows_and_tolerates_task_retries():
    first_run = "('DAU', 1, '2025-03-02'), ('gone', 2, '2025-03-02')"
    second_run = "('DAU', 5, '2025-03-03'), ('DAU', 5, '2025-03-03'), ('dau', NULL, '2025-03-03')"
    with duckdb.connect() as connection:
        for staged_values in (first_run, second_run):
            connection.sql(
                "CREATE OR REPLACE TABLE staged AS SELECT DATE '2025-03-01' AS date, * "
                f"FROM (VALUES {staged_values}) AS run(metric_name, metric_value, computed_at)"
            )
            for statement in database.build_upsert_statements("staged", "main.metrics"):
                connection.sql(statement)
        stored = connection.sql(
            "SELECT metric_name, metric_value, day(computed_at) FROM metrics"
        )
        assert sorted(stored.fetchall()) == [
            ("DAU", 5, 3),
            ("dau", None, 3),
            ("gone", 2, 2),
        ]


def test_rejects_sql_injection_in_table_name():
    with pytest.raises(ValueError):
        database.build_upsert_statements("staged", "metrics; SELECT 1")


@pytest.mark.parametrize("failure", [None, RuntimeError])
def test_drops_staging_table_on_success_and_failure(failure):
    with mock.patch.object(
        database, "_run_transaction", side_effect=[failure, None]
    ) as mock_transaction:
        with pytest.raises(failure) if failure else nullcontext():
            database.upsert_metrics(mock.Mock(), "jdbc:none")
    assert mock_transaction.call_args.args[-1][0].startswith(
        "DROP TABLE IF EXISTS watchtally_staging_"
    )
