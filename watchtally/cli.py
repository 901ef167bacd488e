"""Run a job on a warehouse, or a query on a data folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchtally import schemas
from watchtally.functions.identifiers import KEY_HASHES, Partitioner
from watchtally.functions.times import require_day, utc_now
from watchtally.jobs import (
    backfill,
    end_to_end,
    exports,
    ingest,
    intake,
    recompute,
    upkeep,
)
from watchtally.operators.messages import decode_messages, get_decoded_events
from watchtally.plans.catalog import QUERIES
from watchtally.plans.workspace import INPUT_NAME_BY_TABLE, read_seed_tables
from watchtally.session import build_session
from watchtally.sources import database, tables, topic
from watchtally.sources.files import Folder
from watchtally.sources.warehouse import Warehouse
from watchtally.streaming import aggregates, loading, viewing

# Streaming jobs, grouped by input type.
REQUEST_STREAMS = {"intake": loading.start_intake}
MESSAGE_STREAMS = {
    "ingest": loading.start_ingest,
    "day-metrics": aggregates.start_day_metrics,
    "take-over": aggregates.start_take_over,
}
EVENT_STREAMS = {
    "recompute": aggregates.start_recompute,
    "trending-titles": aggregates.start_trending_titles,
    "user-returns": aggregates.start_user_returns,
    "deduplication": loading.start_deduplication,
    "resume-positions": viewing.start_resume_positions,
    "view-pairs": viewing.start_view_pairs,
    "visits": viewing.start_visits,
}
STREAMS = REQUEST_STREAMS | MESSAGE_STREAMS | EVENT_STREAMS

_PARAMETER_TYPES = {
    int: int,
    date: require_day,
    datetime: datetime.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if any date failed to publish, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.run is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    target = Warehouse(spark, args.warehouse) if "warehouse" in args else spark
    return args.run(target, args) or 0


def _list_queries() -> int:
    """List the built-in queries."""
    lines = [
        f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    ]
    print("\n".join(lines))
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    query = QUERIES[args.name]
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    overrides = {}
    for name, raw_value in args.set:
        if name not in parameters:
            raise SystemExit(
                f"{args.name} has only these parameters: {list(parameters)}"
            )
        overrides[name] = _PARAMETER_TYPES.get(parameters[name].annotation, str)(
            raw_value
        )
    _write_or_show(query(spark, args.data_dir, **overrides), args)


def _show_table(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export a table from the latest or an earlier snapshot."""
    _write_or_show(
        warehouse.snapshot(args.snapshot).read(tables.ALL_TABLES[args.table]), args
    )


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL over the tables of the latest snapshot."""
    tables.create_views(warehouse.snapshot())
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _import_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the events, offsets, aggregates and metrics found in a data folder."""
    folder = Folder(warehouse.spark, args.data_dir)
    found_tables = [
        table
        for table, name in INPUT_NAME_BY_TABLE.items()
        if folder.exists(f"{name}.parquet")
    ]
    if not found_tables:
        raise SystemExit(f"{args.data_dir} holds no table to import")
    ingest.import_tables(
        warehouse, *read_seed_tables(warehouse.spark, args.data_dir, *found_tables)
    )


def _ingest_requests(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate a batch of posted requests and publish the accepted ones to the topic."""
    requests = _read_requests(warehouse, args)
    if not intake.publish_requests(
        warehouse, requests, args.batch, _build_partitioner(args)
    ):
        print(f"batch {args.batch} has been taken in before")


def _repartition(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Copy another topic into the warehouse's empty topic, repartitioned by user."""
    source_messages = warehouse.spark.read.schema(schemas.TOPIC_MESSAGE).parquet(
        args.messages
    )
    intake.repartition_topic(warehouse, source_messages, _build_partitioner(args))


def _send_to_kafka(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Forward new messages from the warehouse's topic to Kafka."""
    send = partial(topic.write_kafka, servers=args.servers, topic=args.topic)
    intake.forward_messages(warehouse, send)


def _load_backlog(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest the topic's messages, starting from the committed offsets."""
    if args.messages:
        messages = warehouse.spark.read.schema(schemas.TOPIC_MESSAGE).parquet(
            args.messages
        )
    else:
        messages = warehouse.read(tables.TOPIC)
    _print_report(ingest.load_backlog(warehouse, messages))


def _run_pipeline(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the end-to-end pipeline, from a batch of requests to published metrics."""
    run_report = end_to_end.requests_to_metrics(
        warehouse,
        _read_requests(warehouse, args),
        args.batch,
        partitioner=_build_partitioner(args),
    )
    return _print_run_report(run_report)


def _recompute(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Recompute and publish specific dates, outdated dates, or the full history."""
    if args.outdated:
        return _print_run_report(recompute.recompute_outdated(warehouse))
    return _print_run_report(recompute.recompute(warehouse, args.dates))


def _recompute_yesterday(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Recompute and publish the previous UTC day; intended for scheduled runs."""
    return _print_run_report(
        recompute.recompute_yesterday(warehouse, earlier_days=args.earlier_days)
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Recompute and publish a date range, or resume an interrupted backfill."""
    report = backfill.backfill(
        warehouse, args.first, args.last, args.began_at or utc_now()
    )
    return int(any(row["outcome"] == "failed" for row in _print_report(report)))


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Publish the stored aggregates without recomputing them."""
    return _print_run_report(recompute.publish_stored(warehouse))


def _upsert_to_postgres(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert the published metrics into PostgreSQL."""
    database.upsert_metrics(
        warehouse.read(tables.METRIC_VALUES, args.dates), args.url, args.table
    )


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the events or the published metrics to a new folder as JSON lines."""
    if args.what == "events":
        exports.archive_events(warehouse.read(tables.EVENTS, args.dates), args.folder)
    else:
        exports.export_metrics(
            warehouse.read(tables.METRIC_VALUES, args.dates), args.folder
        )


def _replay(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repair dead letters caused by known client errors and store the recovered events."""
    print(json.dumps({"recovered": ingest.replay_dead_letters(warehouse).count()}))


def _purge(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Delete delivery test events from the event store."""
    _print_report(upkeep.purge_events(warehouse, args.prefix).filter("deleted > 0"))
    return (
        _print_run_report(recompute.recompute_purged(warehouse))
        if args.republish
        else 0
    )


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact the small files written by streaming jobs."""
    upkeep.compact(warehouse, args.max_folders)


def _list_unused_folders(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List folders that no recent snapshot references, without deleting them."""
    oldest_snapshot = warehouse.snapshot(
        max(warehouse.snapshot().version - args.keep + 1, 0)
    )
    for folder in upkeep.find_unused_folders(warehouse, oldest_snapshot):
        print(folder)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job until it catches up, or indefinitely if a trigger interval is set."""
    spark = warehouse.spark
    if args.folder:
        schema = (
            schemas.REQUEST if args.job in REQUEST_STREAMS else schemas.TOPIC_MESSAGE
        )
        stream = topic.read_file_stream(spark, args.folder, schema, args.batch_bytes)
    elif args.job in REQUEST_STREAMS:
        raise SystemExit("requests are read from a --folder")
    else:
        stream = topic.read_kafka_stream(
            spark, args.kafka, args.topic, args.offsets, args.batch_bytes
        )
    if args.job in EVENT_STREAMS:
        stream = get_decoded_events(decode_messages(stream))
    options = (
        {"partitioner": _build_partitioner(args)} if args.job in REQUEST_STREAMS else {}
    )
    STREAMS[args.job](stream, warehouse, args.interval, **options).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchtally", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *, warehouse: bool = True, rows: bool = False
    ):
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if warehouse:
            sub.add_argument("warehouse", help="the folder that holds the tables")
        if rows:
            sub.add_argument(
                "--rows", type=int, default=20, help="how many rows to print"
            )
            sub.add_argument(
                "--out", help="write all rows as Parquet to this new folder instead"
            )
        return sub

    def add_partitioner_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("--partitions", type=int, default=Partitioner.partitions)
        sub.add_argument("--key-hash", choices=KEY_HASHES, default=Partitioner.key_hash)
        return sub

    date_options = {
        "dest": "dates",
        "type": require_day,
        "action": "append",
        "metavar": "YYYY-MM-DD",
    }

    add_command("queries", _list_queries, warehouse=False)

    sub = add_command("query", _run_query, warehouse=False, rows=True)
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument("data_dir", help="the folder that holds the input tables")
    sub.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="a text, a number, a date, a UTC time or minutes in place of the query's default",
    )

    sub = add_command("show", _show_table, rows=True)
    sub.add_argument("table", choices=tables.ALL_TABLES)
    sub.add_argument("--snapshot", type=int, help="the number of an earlier snapshot")

    add_command("sql", _run_sql, rows=True).add_argument("statement")
    add_command("import", _import_tables).add_argument("data_dir")

    for sub in (
        add_command("intake", _ingest_requests),
        add_command("run", _run_pipeline),
    ):
        add_partitioner_args(sub).add_argument(
            "requests", help="Parquet files of posted requests"
        )
        sub.add_argument(
            "--batch", type=int, required=True, help="a new number for each batch"
        )

    sub = add_partitioner_args(add_command("repartition", _repartition))
    sub.add_argument(
        "messages", help="Parquet files with the messages of the old topic"
    )

    sub = add_command("send", _send_to_kafka)
    sub.add_argument("servers")
    sub.add_argument("--topic", default=topic.EVENT_TOPIC)

    sub = add_command("load", _load_backlog)
    sub.add_argument(
        "--messages", help="Parquet files to read instead of the warehouse's topic"
    )

    scope = add_command("recompute", _recompute).add_mutually_exclusive_group(
        required=True
    )
    scope.add_argument("--date", **date_options)
    scope.add_argument(
        "--outdated", action="store_true", help="those that new events bear on"
    )
    scope.add_argument("--all", action="store_true", help="every day with events")

    sub = add_command("yesterday", _recompute_yesterday)
    sub.add_argument(
        "--earlier-days", type=int, default=0, help="7 or more completes retention"
    )

    sub = add_command("backfill", _backfill)
    sub.add_argument("first", type=require_day)
    sub.add_argument("last", type=require_day)
    sub.add_argument(
        "--began-at",
        type=datetime.fromisoformat,
        help="when the stopped backfill began, in UTC",
    )

    add_command("publish", _publish)

    sub = add_command("push", _upsert_to_postgres)
    sub.add_argument("url", help="the JDBC URL; keep the password in ~/.pgpass")
    sub.add_argument("--table", default=database.METRIC_TABLE)
    sub.add_argument("--date", **date_options)

    sub = add_command("export", _export)
    sub.add_argument("what", choices=["events", "metrics"])
    sub.add_argument("folder")
    sub.add_argument("--date", **date_options)

    add_command("replay-dead-letters", _replay)

    sub = add_command("purge", _purge)
    sub.add_argument("--prefix", default=upkeep.TEST_EVENT_PREFIX)
    sub.add_argument(
        "--republish", action="store_true", help="recompute the changed dates at once"
    )

    sub = add_command("compact", _compact)
    sub.add_argument(
        "--max-folders", type=int, default=100, help="per partition, left as they are"
    )

    sub = add_command("unused", _list_unused_folders)
    sub.add_argument(
        "--keep", type=int, default=100, help="how many snapshots stay readable"
    )

    sub = add_partitioner_args(add_command("stream", _run_stream))
    sub.add_argument("job", choices=STREAMS)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--folder", help="where Parquet files of requests or messages arrive"
    )
    source.add_argument("--kafka", metavar="SERVERS")
    sub.add_argument("--topic", default=topic.EVENT_TOPIC)
    sub.add_argument(
        "--offsets", default="earliest", help="startingOffsets for the first run"
    )
    sub.add_argument("--interval", help="time between batches, such as '1 minute'")
    sub.add_argument(
        "--batch-bytes", type=int, help="the most that a batch reads; 64 MB per core"
    )
    return parser


def _read_requests(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(schemas.REQUEST).parquet(args.requests)


def _build_partitioner(args: argparse.Namespace) -> Partitioner:
    return Partitioner(args.partitions, args.key_hash)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


def _print_report(report: DataFrame) -> list[dict]:
    """Print a job report (one row per date or topic partition) as JSON lines and return its rows."""
    rows = [row.asDict() for row in report.orderBy(report.columns[0]).collect()]
    for row in rows:
        print(json.dumps(row, default=str))
    return rows


def _print_run_report(run_report: recompute.RunReport) -> int:
    for date_report in run_report.dates:
        print(
            json.dumps(
                asdict(date_report) | {"duration": round(run_report.seconds, 3)},
                default=str,
            )
        )
    return 1 if run_report.failed else 0
