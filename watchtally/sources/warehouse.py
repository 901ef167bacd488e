"""Parquet tables with atomic multi-table commits.

Overwriting Parquet partitions in place exposes partial writes, leaves stale data when a date's new
result is empty, and cannot span tables. Instead, jobs write each result to a new directory and
then commit a versioned snapshot file that lists the active directories::

    <root>/events/write=3f9c.../month_key=202503/event_day=2025-03-12/part-*.parquet
    <root>/_snapshots/000000000042/snapshot.json

A job that fails before committing has no visible effect. Concurrent writers require the root to
be on a file system with atomic directory renames.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchtally.frames import repartition_for_write, conform_to_schema, create_empty_df
from watchtally.functions.times import is_in_days, month_key
from watchtally.schemas import INT, STRING, build_schema
from watchtally.sources.files import Folder
from watchtally.sources.scratch import staged

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Directories of at least this size are not worth compacting.
LARGE_FOLDER_BYTES = 1 << 30


class ConflictError(RuntimeError):
    """Raised when a concurrent transaction has already committed a conflicting change."""


@dataclass(frozen=True, eq=False)
class Table:
    """The name, schema and storage layout of a table.

    A table with a ``day`` column is partitioned by that column's ``month_key``. Large tables
    should set ``daily`` to subpartition each month by day. Other tables may specify a
    ``partition`` column or be hash-partitioned by key into ``buckets``. ``order`` sorts the
    rows within files, and the ``searched`` column gets Bloom filters. A table with a ``key``
    supports upserts; its day column, if any, must be determined by the key.
    """

    name: str
    schema: StructType
    day: str | None = None
    daily: bool = False
    partition: str | None = None
    buckets: int = 0
    order: tuple[str, ...] = ()
    searched: str | None = None
    key: tuple[str, ...] = ()

    @property
    def read_schema(self) -> StructType:
        """The schema exposed to readers, including ``month_key`` for date-partitioned tables."""
        return build_schema(self.schema, month_key=INT) if self.day else self.schema

    def partitioning(self) -> dict[str, Column]:
        """Return a mapping of partition column names to their expressions."""
        if self.day:
            month_spec = {"month_key": month_key(self.day)}
            return (
                month_spec | {self.day: F.col(self.day)} if self.daily else month_spec
            )
        if self.buckets:
            return {"bucket": F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))}
        return {self.partition: F.col(self.partition)} if self.partition else {}

    def partition_path(self) -> Column:
        """Return an expression for a row's partition path, relative to its write directory."""
        columns = self.partitioning().items()
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{k}="), v.cast("string")) for k, v in columns)
        )

    def partitions_of(self, days: Collection[date] | None) -> set[str] | None:
        """Return the partition paths for ``days``. ``None`` means all partitions."""
        if days is None:
            return None
        months = {day: f"month_key={day.year * 100 + day.month}" for day in days}
        return {
            f"{months[day]}/{self.day}={day}" if self.daily else months[day]
            for day in days
        }


def parse_partition_days(folders: Iterable[str]) -> set[date]:
    """Parse the dates from a daily table's partition directories."""
    return {date.fromisoformat(folder.rsplit("=", 1)[1]) for folder in folders}


class Snapshot:
    """A consistent view of all tables as of one commit, isolated from later writes."""

    def __init__(
        self,
        warehouse: "Warehouse",
        version: int,
        folders: list[str],
        progress: dict[str, int],
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.folders = list(folders)
        self.progress = dict(progress)

    def folders_of(
        self, table: Table, days: Collection[date] | None = None
    ) -> list[str]:
        """List a table's directories, or only those that may contain ``days``, oldest first."""
        return self._folders_in(table, table.partitions_of(days))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``. An unwritten table reads as empty."""
        df = self._read_folders(table, self.folders_of(table, days))
        return df if days is None else df.filter(is_in_days(table.day, days))

    def read_since(self, table: Table, base: "Snapshot") -> DataFrame:
        """Read the rows appended or rewritten since the ``base`` snapshot."""
        base_folders = set(base.folders)
        return self._read_folders(
            table, [f for f in self.folders_of(table) if f not in base_folders]
        )

    def _folders_in(
        self, table: Table, partitions: Collection[str] | None
    ) -> list[str]:
        folders = [
            folder
            for folder in list(self.folders)
            if folder.startswith(f"{table.name}/")
        ]
        return (
            folders
            if partitions is None
            else [f for f in folders if _partition_path(f) in partitions]
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        scan_schema = build_schema(table.read_schema, write=STRING)
        if not folders:
            return create_empty_df(self.spark, scan_schema)
        root = self.warehouse.root
        reader = self.spark.read.schema(scan_schema).option(
            "basePath", root.path(table.name)
        )
        return reader.parquet(*map(root.path, folders))

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        return self._scan(table, folders).selectExpr(*table.read_schema.names)


class Transaction(Snapshot):
    """Pending writes on top of a snapshot, visible only to this transaction until committed.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.version, base.folders, base.progress)
        self.base = base
        self._claims: list[tuple[Table, Collection[str] | None]] = []

    def append(
        self, table: Table, rows: DataFrame, *, balanced: bool = False
    ) -> DataFrame:
        """Append rows and return them as read from storage. Appends never conflict with each other.

        Rows are repartitioned into evenly sized files unless they are already ``balanced``.
        """
        new_folders = self._write(table, rows, balanced)
        self.folders.extend(new_folders)
        return self._read_folders(table, new_folders)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date] | None = None,
        *,
        balanced: bool = False,
    ) -> None:
        """Overwrite the whole table, or only ``days``, clearing any that have no new rows."""
        if days is not None and not days:
            return
        if days and not table.daily:
            existing_df = self._read_folders(table, self.folders_of(table, days))
            unchanged_df = existing_df.filter(~is_in_days(table.day, days)).drop(
                "month_key"
            )
            rows = unchanged_df.unionByName(conform_to_schema(rows, table.schema))
        self._replace_partitions(table, rows, table.partitions_of(days), balanced)

    def upsert(
        self, table: Table, rows: DataFrame, deleting: Column | None = None
    ) -> set[str]:
        """Upsert rows by key. Rows matching ``deleting`` delete their key instead.

        Rewrites the affected partitions and returns their paths.
        """
        with staged(rows) as changes_df:
            paths_df = changes_df.select(table.partition_path()).distinct()
            affected_partitions = {path for (path,) in paths_df.collect()}
            if affected_partitions:
                existing_df = self._read_folders(
                    table, self._folders_in(table, affected_partitions)
                )
                unchanged_df = existing_df.join(
                    changes_df, list(table.key), "left_anti"
                )
                upserts_df = (
                    changes_df if deleting is None else changes_df.filter(~deleting)
                )
                merged_df = conform_to_schema(unchanged_df, table.schema).union(
                    conform_to_schema(upserts_df, table.schema)
                )
                self._replace_partitions(table, merged_df, affected_partitions)
        return affected_partitions

    def delete(self, table: Table, condition: Column) -> DataFrame | None:
        """Delete matching rows from a partitioned, append-only table and return them, if any.

        Only directories containing matches are rewritten. Concurrent appends do not conflict.
        """
        folder_col = F.format_string(
            f"{table.name}/write=%s/%s", "write", table.partition_path()
        )
        folders_df = (
            self._scan(table, self.folders_of(table))
            .filter(condition)
            .select(folder_col)
        )
        folders = [row[0] for row in folders_df.distinct().collect()]
        if not folders:
            return None
        existing_df = self._read_folders(table, folders)
        self._swap(
            folders,
            self._write(table, existing_df.filter(~condition.eqNullSafe(True)), True),
        )
        return existing_df.filter(condition)

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact the small directories in each partition that has over ``max_folders`` of them."""
        partitions: dict[str, list[str]] = {}
        for folder in self.folders_of(table):
            partitions.setdefault(_partition_path(folder), []).append(folder)
        to_compact = []
        for folders in (
            folders for folders in partitions.values() if len(folders) > max_folders
        ):
            small_folders = [
                f for f in folders if self.warehouse.root.size(f) < LARGE_FOLDER_BYTES
            ]
            to_compact += small_folders if len(small_folders) > max_folders else []
        if to_compact:
            self._swap(
                to_compact, self._write(table, self._read_folders(table, to_compact))
            )

    def commit(self) -> Snapshot:
        """Commit all writes atomically, or raise ``ConflictError`` without applying any."""
        latest = self.base
        if (self.folders, self.progress) == (latest.folders, latest.progress):
            return latest
        while True:
            snapshot = self._applied_to(latest)
            try:
                self.warehouse.save(snapshot)
                return snapshot
            except FileExistsError:
                latest = self.warehouse.snapshot()

    def _applied_to(self, latest: Snapshot) -> Snapshot:
        base = self.base
        base_folders = set(base.folders)
        removed_folders = base_folders - set(self.folders)
        new_progress = {
            job: batch
            for job, batch in self.progress.items()
            if base.progress.get(job) != batch
        }
        if (
            not removed_folders <= set(latest.folders)
            or any(
                latest.progress.get(job) != base.progress.get(job)
                for job in new_progress
            )
            or any(
                latest._folders_in(*scope) != base._folders_in(*scope)
                for scope in self._claims
            )
        ):
            raise ConflictError(f"snapshot {latest.version} has changed the same rows")
        folders = [folder for folder in latest.folders if folder not in removed_folders]
        folders += [folder for folder in self.folders if folder not in base_folders]
        return Snapshot(
            self.warehouse, latest.version + 1, folders, latest.progress | new_progress
        )

    def _replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: set[str] | None,
        balanced: bool = False,
    ) -> None:
        self._claims.append((table, partitions))
        self._swap(
            self._folders_in(table, partitions), self._write(table, rows, balanced)
        )

    def _swap(self, old_folders: list[str], new_folders: list[str]) -> None:
        self.folders.extend(new_folders)
        for folder in old_folders:
            self.folders.remove(folder)

    def _write(
        self, table: Table, rows: DataFrame, balanced: bool = False
    ) -> list[str]:
        partitioning = table.partitioning()
        rows = conform_to_schema(rows, table.schema).withColumns(partitioning)
        if not balanced:
            rows = repartition_for_write(
                rows, [table.day] if table.day else list(partitioning)
            )
        if sort_columns := list(
            dict.fromkeys(filter(None, [*partitioning, table.day, *table.order]))
        ):
            rows = rows.sortWithinPartitions(*sort_columns)

        root = self.warehouse.root
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if table.searched:
            writer.option(f"parquet.bloom.filter.enabled#{table.searched}", "true")
            writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        writer.parquet(root.path(folder), partitionBy=list(partitioning) or None)
        return root.matching(
            "/".join([folder, *(f"{name}=*" for name in partitioning)])
        )


class Warehouse:
    """A set of tables under one root directory, which is created by the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._last_seen = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version``, or the latest by default. Version 0 is empty."""
        if version is None:
            # Listing slows down with every commit, so cache the version and let streams list once.
            version = self._last_seen or int(
                self.root.last_name("_snapshots/[0-9]*") or 0
            )
            while self.root.exists(_snapshot_dir(version + 1)):
                version += 1
            self._last_seen = version
        if version == 0:
            return Snapshot(self, 0, [], {})
        manifest = json.loads(
            self.root.read_text(f"{_snapshot_dir(version)}/snapshot.json")
        )
        return Snapshot(self, version, manifest["folders"], manifest["progress"])

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table's latest version. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(table, days)

    def transact(
        self, operation: Callable[[Transaction], Result], attempts: int = 5
    ) -> Result:
        """Run ``operation`` and commit its writes, retrying on the latest snapshot on conflict."""
        for attempt in range(1, attempts + 1):
            txn = Transaction(self.snapshot())
            result = operation(txn)
            try:
                txn.commit()
                break
            except ConflictError as conflict:
                if attempt == attempts:
                    raise
                log.info("attempt %d is repeated: %s", attempt, conflict)
        return result

    def transact_once(
        self, job: str, batch: int, operation: Callable[[Transaction], object]
    ) -> bool:
        """Like ``transact``, but skip a batch the job already committed. Return whether it ran.

        Intended for streams with increasing batch IDs. The ID is committed atomically with the
        rows, so a batch retried after a crash is applied exactly once. An ID below the last
        committed one raises ``ValueError``, since it is unknown whether its rows were processed.
        """

        def run_if_uncommitted(txn: Transaction) -> bool:
            last_batch = txn.progress.get(job, -1)
            if batch < last_batch:
                raise ValueError(
                    f"batch {batch} of {job} comes after its batch {last_batch}"
                )
            if batch == last_batch:
                return False
            operation(txn)
            txn.progress[job] = batch
            return True

        return self.transact(run_if_uncommitted)

    def save(self, snapshot: Snapshot) -> None:
        """Save a snapshot. Raises ``FileExistsError`` if another job committed that version."""
        staging_dir = f"_snapshots/draft-{uuid.uuid4().hex}"
        manifest = {"folders": snapshot.folders, "progress": snapshot.progress}
        self.root.write_text(
            f"{staging_dir}/snapshot.json", json.dumps(manifest, indent=1)
        )
        self.root.move(staging_dir, _snapshot_dir(snapshot.version))


def _snapshot_dir(version: int) -> str:
    return f"_snapshots/{version:012d}"


def _partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[2:])
