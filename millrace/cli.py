"""Load JSON message logs into tables, exactly once.

Options can also come from a file, one per line, named as @FILE. Database credentials come from the environment
variables MILLRACE_JDBC_USER and MILLRACE_JDBC_PASSWORD, or from the spark.millrace.jdbc.* settings.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.time import COMMIT_SECONDS, WINDOW_SECONDS
from millrace.jobs.backfill import HourlyBackfill
from millrace.jobs.insert import insert_rows
from millrace.jobs.rebuild import rebuild_target
from millrace.jobs.redrive import redrive
from millrace.jobs.upgrade import fill_added_columns
from millrace.operators.added_columns import AddedColumn
from millrace.operators.codec import encode
from millrace.operators.mapping import TopicMapping
from millrace.plans.catalog import PLANS
from millrace.runtime import build_session
from millrace.schemas import EMPLOYEE_SCHEMA, GROUP_OFFSET_SCHEMA
from millrace.sinks.database import Database
from millrace.sinks.folder import FolderStore
from millrace.sinks.jdbc import JdbcStore
from millrace.sinks.store import Batch, Store
from millrace.sources.generator import DEFAULT_COUNT, DEFAULT_SEED, generate_employees
from millrace.sources.kafka import KafkaLog
from millrace.sources.log import FolderLog, Log, ParquetLog
from millrace.sources.tables import BATCH_BYTES, DATABASE_BATCH_BYTES
from millrace.streaming.archive import Archive
from millrace.streaming.changes import ApplyChanges
from millrace.streaming.employees import (
    IngestWithTotals,
    LiveDepartmentTotals,
    UpsertLatest,
)
from millrace.streaming.groups import OffsetsExpired, ConsumerGroup
from millrace.streaming.ingest import (
    Ingest,
    PartitionHalted,
    StrictIngest,
    log_commit,
    build_progress_report,
)
from millrace.streaming.job import MAX_ROWS_PER_COMMIT, Commits, Listener, StreamJob
from millrace.streaming.monitors import RejectRateAlerts, SlidingThroughput
from millrace.streaming.pay_slips import EnrichPaySlips
from millrace.streaming.routing import RouteTopics
from millrace.streaming.sessions import DropRetries, KeySessions
from millrace.streaming.windows import (
    CollectWindows,
    CountWindows,
    CountWindowsWithCutoff,
)

_STREAM_JOBS = {
    "archive": Archive,
    "upsert": UpsertLatest,
    "changes": ApplyChanges,
    "pay-slips": EnrichPaySlips,
    "department-totals": LiveDepartmentTotals,
    "window-totals": IngestWithTotals,
    "window-counts": CountWindows,
    "window-cutoff": CountWindowsWithCutoff,
    "window-lists": CollectWindows,
    "throughput": SlidingThroughput,
    "reject-rates": RejectRateAlerts,
    "key-sessions": KeySessions,
    "retries": DropRetries,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (OffsetsExpired, PartitionHalted) as halt:
        raise SystemExit(str(halt)) from halt


def _produce(spark: SparkSession, options: Namespace) -> None:
    """Publish seeded, made-up employee records."""
    _open_log(spark, options).publish(
        encode(generate_employees(spark, options.count, options.seed)), options.topic
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the rows of a Parquet table as JSON messages."""
    _open_log(spark, options).publish(
        encode(spark.read.parquet(options.input), options.key), options.topic
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Insert a topic's records into a table, each exactly once."""
    job = _build_ingest_job(options, StrictIngest if options.strict else Ingest)
    store = _open_store(spark, options)
    job = replace(
        job, window_seconds=options.window_seconds, wall_clock=options.wall_clock
    )
    log = _open_log_for_job(job, store, options)
    if not options.group:
        return _run_streaming_query(
            job, log.stream(options.topic), store, options, log_commit
        )
    group = ConsumerGroup(log, options.topic, options.group, store)
    path = options.group_offsets
    exported = spark.read.schema(GROUP_OFFSET_SCHEMA).parquet(path) if path else None
    messages, options.checkpoint = group.resume(
        options.checkpoint, exported, reset=not options.no_reset
    )
    return _run_streaming_query(
        job, messages, store, options, log_commit, lambda writes: group.save()
    )


def _progress(spark: SparkSession, options: Namespace) -> None:
    """Show what an ingest job, running or not, has loaded and rejected in its newest windows."""
    build_progress_report(_open_store(spark, options)).orderBy(
        "window_start", ascending=False
    ).show(options.windows)


def _route(spark: SparkSession, options: Namespace) -> None:
    """Load every mapped topic into a table of its own."""
    job = RouteTopics(TopicMapping.from_table(spark.read.parquet(options.mapping)))
    store = _open_store(spark, options)
    _run_streaming_query(
        job, _open_log_for_job(job, store, options).stream(), store, options
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run one of the other stream jobs."""
    job = _STREAM_JOBS[options.job]()
    store = _open_store(spark, options)
    _run_streaming_query(
        job,
        _open_log_for_job(job, store, options).stream(options.topic),
        store,
        options,
    )


def _fill(spark: SparkSession, options: Namespace) -> None:
    """Fill added columns, from the log, in the rows that a stopped ingest has loaded."""
    fill_added_columns(
        _build_ingest_job(options),
        _open_store(spark, options),
        _open_log(spark, options).read(options.topic),
    )


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a lost table from the log, spooled windows and staged rows. Ingest can go on into it with --lineage."""
    spooled = spark.read.parquet(options.spooled)
    staged = spark.read.parquet(options.staged)
    rebuild_target(
        _open_store(spark, options),
        options.topic,
        _open_log(spark, options).read(options.topic),
        spooled,
        staged,
    )


def _insert(spark: SparkSession, options: Namespace) -> None:
    """Insert the rows of a Parquet table, all or none."""
    batch = Batch(options.once, 0) if options.once else None
    insert_rows(_open_store(spark, options), spark.read.parquet(options.input), batch)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Write a topic, or some hours of it, to hourly folders."""
    backfill = HourlyBackfill(FolderStore(spark, options.target), options.schema)
    backfill.run(
        _open_log(spark, options).read(options.topic), options.start, options.end
    )


def _release(spark: SparkSession, options: Namespace) -> None:
    """Lift the halts of a stopped strict ingest: load what was held up and quarantine the rest."""
    _build_ingest_job(options, StrictIngest).release(_open_store(spark, options))


def _redrive(spark: SparkSession, options: Namespace) -> None:
    """Recover the records of quarantined messages that can be repaired."""
    redrive(_open_store(spark, options), options.schema, options.charset)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made plan over a data folder."""
    result = PLANS[options.plan](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_ingest_job(options: Namespace, kind: type[Ingest] = Ingest) -> Ingest:
    return kind(
        options.schema,
        options.lineage,
        group_id=options.group,
        added=tuple(options.add),
    )


def _run_streaming_query(
    job: StreamJob,
    messages: DataFrame,
    store: Store,
    options: Namespace,
    *listeners: Listener,
) -> None:
    commits = Commits(
        MAX_ROWS_PER_COMMIT if job.needs_offset_order and not options.kafka else None,
        listeners,
    )
    if options.catch_up:
        job.catch_up(messages, store, options.checkpoint, commits)
    else:
        query = job.start(
            messages, store, options.checkpoint, options.commit_seconds, commits
        )
        try:
            while not query.awaitTermination(options.commit_seconds):
                job.check(store)
        finally:
            query.stop()
    job.check(store)


def _open_log(
    spark: SparkSession, options: Namespace, batch_bytes: int | None = BATCH_BYTES
) -> KafkaLog | FolderLog | ParquetLog:
    if options.kafka:
        return KafkaLog(spark, options.kafka, _parse_key_values(options.kafka_option))
    if options.log:
        return FolderLog(spark, options.log, batch_bytes=batch_bytes)
    return ParquetLog(spark, options.parquet_log, batch_bytes)


def _open_log_for_job(job: StreamJob, store: Store, options: Namespace) -> Log:
    """The log in batches that suit the store. To be put in offset order, all files that wait must come together."""
    batch_bytes = DATABASE_BATCH_BYTES if isinstance(store, JdbcStore) else BATCH_BYTES
    return _open_log(
        store.spark, options, None if job.needs_offset_order else batch_bytes
    )


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    if options.target.startswith("jdbc:"):
        return JdbcStore(
            spark,
            Database.from_settings(spark, options.target),
            options.table,
            _parse_key_values(options.column),
        )
    return FolderStore(spark, options.target)


def _parse_key_values(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _log_options(parser: ArgumentParser, writable: bool = False) -> None:
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers' comma-separated addresses"
    )
    choice.add_argument(
        "--log",
        metavar="FOLDER",
        help="a log that produce and publish keep in a shared folder",
    )
    if not writable:
        choice.add_argument(
            "--parquet-log", metavar="PATH", help="Parquet files of messages"
        )
    parser.add_argument(
        "--kafka-option", metavar="NAME=VALUE", action="append", default=[]
    )


def _writable_log_options(parser: ArgumentParser) -> None:
    _log_options(parser, writable=True)


def _topic_option(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", required=True)


def _target_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="a JDBC address, or a shared folder"
    )
    parser.add_argument(
        "--table",
        default="employees",
        help="[schema.]table in a database (default: %(default)s)",
    )
    parser.add_argument(
        "--column",
        metavar="MEMBER=COLUMN",
        action="append",
        default=[],
        help="its name for a member",
    )


def _schema_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema",
        default=EMPLOYEE_SCHEMA,
        help="the record's fields (default: %(default)s)",
    )


def _record_options(parser: ArgumentParser) -> None:
    _schema_option(parser)
    parser.add_argument(
        "--lineage",
        action="store_true",
        help="rows also hold their log position, window and batch",
    )
    parser.add_argument(
        "--group", help="read as this group: from its saved offsets, else from the end"
    )
    parser.add_argument(
        "--add",
        metavar="NAME:TYPE:PATH",
        type=AddedColumn.parse,
        action="append",
        default=[],
        help="a further column that may be missing or unfit, such as site_floor:INT:site/floor",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    parser.add_argument(
        "--commit-seconds",
        type=float,
        default=COMMIT_SECONDS,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop at the log's present end"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("millrace", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *shared: Callable, **settings: object
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:],
            help=action.__doc__,
            description=action.__doc__,
            **settings,
        )
        added.set_defaults(command=action)
        for add_options in shared:
            add_options(added)
        return added

    produce = command(_produce, _writable_log_options, _topic_option)
    produce.add_argument(
        "--count", type=int, default=DEFAULT_COUNT, help="default: %(default)s"
    )
    produce.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="default: %(default)s"
    )

    publish = command(_publish, _writable_log_options, _topic_option)
    publish.add_argument("--input", required=True)
    publish.add_argument(
        "--key",
        nargs="+",
        default=[],
        help="the columns that make up the key (default: no key)",
    )

    ingest = command(
        _ingest,
        _log_options,
        _topic_option,
        _target_options,
        _stream_options,
        _record_options,
    )
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="halt a partition at an invalid message, and fail",
    )
    ingest.add_argument(
        "--no-reset",
        action="store_true",
        help="fail if the group's offsets have expired",
    )
    ingest.add_argument(
        "--group-offsets",
        metavar="PATH",
        help="a Parquet table to take the first offsets from",
    )
    ingest.add_argument(
        "--window-seconds",
        type=float,
        default=WINDOW_SECONDS,
        help="default: %(default)s",
    )
    ingest.add_argument(
        "--wall-clock",
        action="store_true",
        help="window by arrival, not by the messages' time",
    )

    command(_progress, _target_options).add_argument(
        "--windows", type=int, default=20, help="default: %(default)s"
    )
    command(_fill, _log_options, _topic_option, _target_options, _record_options)

    rebuild = command(_rebuild, _log_options, _topic_option, _target_options)
    rebuild.add_argument(
        "--spooled", required=True, help="a Parquet table of spooled windows"
    )
    rebuild.add_argument(
        "--staged", required=True, help="a Parquet table of staged rows"
    )

    route = command(_route, _log_options, _target_options, _stream_options)
    route.add_argument(
        "--mapping", required=True, help="a Parquet table of each topic's columns"
    )

    stream = command(_stream, _log_options, _target_options, _stream_options)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("--topic", help="default: all topics")

    insert = command(_insert, _target_options)
    insert.add_argument("--input", required=True)
    insert.add_argument(
        "--once",
        metavar="NAME",
        help="a name for this load; a rerun under it adds nothing",
    )

    backfill = command(_backfill, _log_options, _topic_option, _schema_option)
    backfill.add_argument("--target", required=True, help="a shared folder")
    backfill.add_argument(
        "--start", type=_utc_time, help="the first hour, such as 2024-03-01T07:00"
    )
    backfill.add_argument("--end", type=_utc_time, help="the hour after the last")

    command(_release, _target_options, _record_options)
    command(_redrive, _target_options, _schema_option).add_argument(
        "--charset", default="gbk"
    )

    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(plan)}" for name, plan in PLANS.items()
    )
    run = command(_run, epilog=listing, formatter_class=RawDescriptionHelpFormatter)
    run.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of the plans below"
    )
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    return parser
