"""Tests for atomic warehouse transactions and conflicts between concurrent writers."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, rows
from watchtally.frames import create_local_df
from watchtally.schemas import DATE, LONG, STRING, build_schema
from watchtally.session import run_concurrently
from watchtally.sources import warehouse as storage
from watchtally.sources.warehouse import Transaction, ConflictError, Table, Warehouse

DATE_PARTITIONED_TABLE = Table("dated", build_schema(day=DATE, figure=LONG), day="day")
BUCKETED_TABLE = Table(
    "keyed", build_schema(name=STRING, figure=LONG), buckets=4, key=("name",)
)

MAY_1 = date(2025, 5, 1)
MAY_2 = date(2025, 5, 2)
JUNE_1 = date(2025, 6, 1)


@pytest.fixture
def dated(spark):
    return lambda *values: create_local_df(spark, values, DATE_PARTITIONED_TABLE.schema)


@pytest.fixture
def keyed(spark):
    return lambda **values: create_local_df(
        spark, values.items(), BUCKETED_TABLE.schema
    )


def test_commit_is_atomic_and_preserves_old_snapshots(warehouse, dated, keyed):
    warehouse.transact(
        lambda txn: txn.append(DATE_PARTITIONED_TABLE, dated((MAY_1, 1)))
    )
    base_snapshot = warehouse.snapshot()
    txn = Transaction(base_snapshot)
    txn.replace(DATE_PARTITIONED_TABLE, dated((MAY_1, 2)))
    txn.upsert(BUCKETED_TABLE, keyed(a=2))
    assert (
        rows(warehouse.read(DATE_PARTITIONED_TABLE), "figure"),
        rows(warehouse.read(BUCKETED_TABLE)),
    ) == ([(1,)], [])
    txn.commit()
    assert rows(warehouse.read(DATE_PARTITIONED_TABLE), "figure") == [(2,)]
    assert rows(warehouse.read(BUCKETED_TABLE)) == [("a", 2)]
    assert rows(
        warehouse.snapshot(base_snapshot.version).read(DATE_PARTITIONED_TABLE), "figure"
    ) == [(1,)]


def test_replace_with_empty_df_clears_day_without_rewriting_other_months(
    warehouse, dated
):
    initial_df = dated((MAY_1, 1), (MAY_2, 2), (JUNE_1, 3))
    warehouse.transact(lambda txn: txn.append(DATE_PARTITIONED_TABLE, initial_df))
    june_folders = warehouse.snapshot().folders_of(DATE_PARTITIONED_TABLE, [JUNE_1])
    warehouse.transact(
        lambda txn: txn.replace(DATE_PARTITIONED_TABLE, dated(), [MAY_1])
    )
    assert rows(warehouse.read(DATE_PARTITIONED_TABLE), "day", "figure") == [
        (MAY_2, 2),
        (JUNE_1, 3),
    ]
    assert (
        warehouse.snapshot().folders_of(DATE_PARTITIONED_TABLE, [JUNE_1])
        == june_folders
    )


def test_upsert_rewrites_only_affected_buckets_and_read_needs_no_shuffle(
    warehouse, keyed
):
    def upsert(**values: int) -> set[str]:
        delete_condition = F.col("figure") == 0
        warehouse.transact(
            lambda txn: txn.upsert(BUCKETED_TABLE, keyed(**values), delete_condition)
        )
        return set(warehouse.snapshot().folders)

    old_folders = upsert(**dict.fromkeys("abcdefgh", 1))
    new_folders = upsert(a=2)
    assert (
        len(old_folders) == len(new_folders) > 1 and len(new_folders - old_folders) == 1
    )
    upsert(**dict.fromkeys("bcdefgh", 0))
    upsert(c=4)
    assert rows(warehouse.snapshot(3).read(BUCKETED_TABLE)) == [("a", 2)]
    assert rows(warehouse.read(BUCKETED_TABLE)) == [("a", 2), ("c", 4)]
    assert "Exchange" not in get_executed_plan(warehouse.read(BUCKETED_TABLE))


def test_compaction_skips_large_folders(warehouse, dated, monkeypatch):
    monkeypatch.setattr(storage, "LARGE_FOLDER_BYTES", 10_000)
    for row_count in (9_000, 1, 1):
        batch_df = dated(*[(MAY_1, value) for value in range(row_count)])
        warehouse.transact(
            lambda txn, batch_df=batch_df: txn.append(DATE_PARTITIONED_TABLE, batch_df)
        )
    large_folder = warehouse.snapshot().folders[0]
    warehouse.transact(lambda txn: txn.compact(DATE_PARTITIONED_TABLE))
    assert warehouse.snapshot().folders[:-1] == [large_folder]
    assert warehouse.read(DATE_PARTITIONED_TABLE).count() == 9_002


def test_only_overlapping_writes_conflict(warehouse, dated):
    first_txn, same_day_txn, other_month_txn, append_txn = [
        Transaction(warehouse.snapshot()) for _ in range(4)
    ]
    first_txn.replace(DATE_PARTITIONED_TABLE, dated((MAY_1, 1)), [MAY_1])
    same_day_txn.replace(DATE_PARTITIONED_TABLE, dated((MAY_1, 2)), [MAY_1])
    other_month_txn.replace(DATE_PARTITIONED_TABLE, dated((JUNE_1, 3)), [JUNE_1])
    append_txn.append(DATE_PARTITIONED_TABLE, dated((MAY_2, 4)))
    first_txn.commit()
    with pytest.raises(ConflictError):
        same_day_txn.commit()
    other_month_txn.commit()
    append_txn.commit()
    assert rows(warehouse.read(DATE_PARTITIONED_TABLE), "figure") == [(1,), (3,), (4,)]


def test_concurrent_commits_do_not_lose_updates(spark, warehouse):
    def increment_count(txn: Transaction) -> None:
        txn.progress["count"] = txn.progress.get("count", 0) + 1

    run_concurrently(
        spark, *[partial(warehouse.transact, increment_count, attempts=12)] * 12
    )
    assert (warehouse.snapshot().version, warehouse.snapshot().progress) == (
        12,
        {"count": 12},
    )


def test_batch_is_applied_exactly_once(warehouse, dated):
    def append(txn: Transaction) -> None:
        txn.append(DATE_PARTITIONED_TABLE, dated((MAY_1, 1)))

    applied = [
        warehouse.transact_once("job", batch_id, append) for batch_id in (0, 0, 2)
    ]
    assert applied == [True, False, True]
    with pytest.raises(ValueError, match="batch 1 of job comes after"):
        warehouse.transact_once("job", 1, append)
    assert warehouse.read(DATE_PARTITIONED_TABLE).count() == 2


@pytest.mark.parametrize("name", ["with space", "ünï", "a=b"])
def test_root_path_supports_special_characters(spark, tmp_path, dated, name):
    warehouse = Warehouse(spark, str(tmp_path / name))
    warehouse.transact(
        lambda txn: txn.append(DATE_PARTITIONED_TABLE, dated((MAY_1, 1)))
    )
    assert rows(warehouse.read(DATE_PARTITIONED_TABLE)) == [(MAY_1, 1, 202505)]
