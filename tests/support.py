"""Test helpers for building small inputs and comparing results."""

import itertools
import json
import math
import re
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from watchtally import schemas
from watchtally.frames import create_local_df
from watchtally.functions.events import with_event_day
from watchtally.jobs.ingest import import_tables
from watchtally.sources.inputs import INPUT_SCHEMAS
from watchtally.sources.tables import EVENTS
from watchtally.sources.warehouse import Warehouse

EPOCH = datetime(1970, 1, 1)


def iso_to_ms(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(iso_timestamp) - EPOCH) // timedelta(milliseconds=1)


def ms_to_date(epoch_ms: int) -> date:
    return (EPOCH + timedelta(milliseconds=epoch_ms)).date()


def make_event(user: str, kind: str, at: str | int, movie: str = "m", **fields) -> dict:
    """Build a stored event record, using defaults for unspecified fields."""
    timestamp_ms = iso_to_ms(at) if isinstance(at, str) else at
    return {
        "event_id": f"{user}-{kind}-{timestamp_ms}-{movie}",
        "user_id": user,
        "movie_id": movie,
        "event_type": kind,
        "timestamp_ms": timestamp_ms,
        "device_type": "TV",
        "session_id": "s",
        "progress_seconds": 0,
        "stored_at": EPOCH + timedelta(milliseconds=timestamp_ms),
    } | fields


def make_message(partition: int, offset: int, value: dict | str | None) -> dict:
    """Build a topic message whose payload is a JSON-encoded event or arbitrary text."""
    if isinstance(value, dict):
        value = json.dumps({name: value[name] for name in schemas.EVENT_FIELDS})
    return {
        "partition_id": partition,
        "message_offset": offset,
        "message_time": EPOCH,
        "message_key": "key",
        "message_value": value,
    }


def make_request(number: int, received_at: str = "2025-03-01T12:00", **fields) -> dict:
    """Build a valid VIEW_STARTED request with ``fields`` as overrides; pass ``...`` to omit a field."""
    body = {
        "event_id": f"e{number}",
        "user_id": "u",
        "movie_id": "m",
        "event_type": "VIEW_STARTED",
        "timestamp": "2025-03-01T10:00:00Z",
        "device_type": "TV",
        "session_id": "s",
        "progress_seconds": 0,
    } | fields
    body_json = json.dumps(
        {name: value for name, value in body.items() if value is not ...}
    )
    return {
        "request_id": number,
        "received_at": datetime.fromisoformat(received_at),
        "body": body_json,
    }


def create_df(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def create_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return with_event_day(create_df(spark, events, schemas.RAW_EVENT))


def append_events(warehouse: Warehouse, events: list[dict]) -> None:
    """Append events to a warehouse's event store."""
    import_tables(
        warehouse, (EVENTS, create_df(warehouse.spark, events, schemas.RAW_EVENT))
    )


def write_parquet(path: Path, rows: list[dict], schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), path, row_group_size=1_000
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_row_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, comparing only the columns of ``expected``."""
    assert_same_table(actual.select(expected.columns).toArrow(), expected.toArrow())


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_at_commit(warehouse: Warehouse, number: int = 1):
    """Inject and expect a crash just before commit ``number`` (1-based) becomes visible."""
    original_save = warehouse.save
    commit_counter = itertools.count(1)

    def save_or_crash(snapshot) -> None:
        if next(commit_counter) == number:
            raise SimulatedCrash("the job has died")
        original_save(snapshot)

    with mock.patch.object(warehouse, "save", save_or_crash):
        with pytest.raises(Exception, match="the job has died"):
            yield


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss in a local session by dropping shuffle outputs and cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def read_task_metrics(
    spark: SparkSession, log_dir: Path, property_key: str
) -> dict[str, list[dict]]:
    """Return the task metrics logged so far, grouped by the value of a job's local property."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    property_by_stage, metrics = {}, defaultdict(list)
    with next(log_dir.glob("local-*")).open() as log:
        for line in (line for line in log if line.endswith("\n")):
            if (
                line.startswith('{"Event":"SparkListenerJobStart"')
                and property_key in line
            ):
                job_start = json.loads(line)
                property_by_stage |= dict.fromkeys(
                    job_start["Stage IDs"], job_start["Properties"].get(property_key)
                )
            elif task_match := re.match(
                r'{"Event":"SparkListenerTaskEnd","Stage ID":(\d+)', line
            ):
                if int(task_match[1]) in property_by_stage and '"Task Metrics"' in line:
                    metrics[property_by_stage[int(task_match[1])]].append(
                        json.loads(line)["Task Metrics"]
                    )
    return dict(metrics)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list:
    # Compare doubles last so rounding error cannot reorder rows that differ in other columns.
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, type(value).__name__, value) for value in values]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
