"""Command-line interface. Run ``python -m weirflow COMMAND --help`` for each job's arguments."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from weirflow.analytics.dashboards import BLOCK_DASHBOARD, COST_DASHBOARD
from weirflow.jobs.append import append_export
from weirflow.jobs.archive import build_archive_report, archive_transactions
from weirflow.jobs.daily_cost import DailyCostTable
from weirflow.jobs.end_to_end import export_to_dashboard, compute_serving_dashboard
from weirflow.jobs.history import aggregate_topic_history
from weirflow.jobs.merge import insert_missing, upsert_records
from weirflow.jobs.publish import publish_export, publish_rows
from weirflow.jobs.quarantine import validate_exports
from weirflow.jobs.repair import replay_repairs, read_dead_letters
from weirflow.jobs.repartition import PARTITIONS, repartition_topics
from weirflow.jobs.rollback import StoredChain
from weirflow.jobs.schedule import (
    PAUSE_SECONDS,
    ROWS_PER_INCREMENT,
    publish_increments,
    build_schedule,
    stage_increments,
)
from weirflow.plans.catalog import QUERIES
from weirflow.schemas import DATASETS, TRANSACTIONS, Dataset
from weirflow.session import build_session
from weirflow.sources.databases import Database, open_database
from weirflow.sources.exports import read_export, read_lines, read_numbered_lines
from weirflow.sources.tables import DatePartitionedTable
from weirflow.sources.topics import EARLIEST, Broker, open_broker
from weirflow.streaming import runner
from weirflow.streaming.feed import MAX_ROWS, Feed, run_feeds
from weirflow.streaming.ingest import ingest
from weirflow.streaming.topic_views import TOPIC_VIEWS

_DATASETS = {dataset.name: dataset for dataset in DATASETS}
_DASHBOARDS = {
    dashboard.dataset.name: dashboard for dashboard in (COST_DASHBOARD, BLOCK_DASHBOARD)
}

_ARGUMENTS = {
    "dataset": dict(choices=_DATASETS),
    "export": dict(help="a CSV file, a folder of *.csv files or a pattern"),
    "view": dict(choices=TOPIC_VIEWS),
    "name": dict(
        choices=QUERIES, metavar="name", help="one of those that `list` shows"
    ),
    "--snapshot": dict(
        required=True, help="the folder that holds the snapshot's Parquet tables"
    ),
    "--transactions": dict(metavar="PATH", help="where the transactions are"),
    "--blocks": dict(metavar="PATH", help="where the blocks are"),
    "--history": dict(
        required=True, help="Parquet files of stored rows, such as a serving table"
    ),
    "--header": dict(action="store_true", help="skip the first line of each file"),
    "--broker": dict(
        required=True, help="kafka://host:port[,host:port], or a folder of records"
    ),
    "--broker-options": dict(
        metavar="FILE", help="key=value lines for the Kafka connector"
    ),
    "--database": dict(
        required=True, help="a JDBC URL, or a folder for Spark SQL tables"
    ),
    "--credentials": dict(
        metavar="FILE", help="key=value lines for JDBC: user, password, ..."
    ),
    "--state": dict(
        required=True, help="a shared folder for the job's progress and own tables"
    ),
    "--starting": dict(
        default=EARLIEST, help="earliest (the default), latest or an ISO-8601 time"
    ),
    "--max-rows": dict(
        type=int, default=MAX_ROWS, help="per increment (default %(default)s)"
    ),
    "--interval": dict(
        default=runner.DEFAULT_INTERVAL, help="between increments (default 2 s)"
    ),
    "--until-caught-up": dict(
        action="store_true", help="stop once all present input is done"
    ),
    "--into": dict(
        required=True, help="the folder for the accepted rows and for the rejects"
    ),
    "--rows": dict(
        type=int, default=ROWS_PER_INCREMENT, help="per increment (%(default)s)"
    ),
    "--pause": dict(
        type=int, default=PAUSE_SECONDS, help="seconds between them (%(default)s)"
    ),
    "--staged": dict(required=True, help="the folder that `stage` wrote into"),
    "--increments": dict(type=int, nargs=2, required=True, metavar=("FIRST", "LAST")),
    "--partitions": dict(
        type=int, default=PARTITIONS, help="per new topic (%(default)s)"
    ),
    "--repairs": dict(
        required=True, help="Parquet files of corrections, by record position"
    ),
    "--output": dict(
        help="a new folder for the result as Parquet; else its first rows are shown"
    ),
}
_BROKER_ARGS = ("--broker", "--broker-options")
_DATABASE_ARGS = ("--database", "--credentials")
_DATASET_PATH_ARGS = ("--transactions", "--blocks")
_STREAM_ARGS = ("--state", "--interval", "--until-caught-up")
_MAINTENANCE_ARGS = ("--history", "--state", "--output")


def _load_settings(path: str | None) -> dict[str, str]:
    """Load key=value settings from a file, which keeps passwords out of the process list."""
    lines = (
        [line.strip() for line in Path(path).read_text().splitlines()] if path else []
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}


def _broker_from_args(spark: SparkSession, args: Namespace) -> Broker:
    return open_broker(spark, args.broker, _load_settings(args.broker_options))


def _database_from_args(spark: SparkSession, args: Namespace) -> Database:
    return open_database(spark, args.database, _load_settings(args.credentials))


def _get_trigger_interval(args: Namespace) -> str | None:
    return runner.UNTIL_CAUGHT_UP if args.until_caught_up else args.interval


def _get_dataset_paths(args: Namespace) -> list[tuple[Dataset, str]]:
    paths = [
        (dataset, path) for dataset in DATASETS if (path := getattr(args, dataset.name))
    ]
    if not paths:
        raise SystemExit("give --transactions, --blocks or both")
    return paths


def _read_stored_rows(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read the Parquet files under `path`. For an archive, read only the current partitions."""
    archive = DatePartitionedTable(spark, path)
    if archive.current_folders():
        return archive.read().select(*dataset.columns)
    return (
        spark.read.schema(dataset.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.orderBy(result_df.columns[0]).show(truncate=False)


def _cmd_screen(spark: SparkSession, args: Namespace) -> None:
    """Store the valid rows of CSV exports and quarantine the invalid lines."""
    validate_exports(
        [(d, read_lines(spark, path)) for d, path in _get_dataset_paths(args)],
        args.into,
    )


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every line of a CSV export to its topic in a single batch."""
    publish_export(
        spark,
        args.export,
        _DATASETS[args.dataset],
        _broker_from_args(spark, args),
        args.header,
    )


def _cmd_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream CSV exports and publish their valid rows in size-limited increments."""
    feeds = [
        Feed(dataset, path, args.max_rows) for dataset, path in _get_dataset_paths(args)
    ]
    run_feeds(
        spark,
        feeds,
        _broker_from_args(spark, args),
        args.state,
        _get_trigger_interval(args),
    )


def _cmd_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish stored Parquet tables of transactions and blocks to their topics."""
    dataset_dfs = [
        (dataset, _read_stored_rows(spark, path, dataset))
        for dataset, path in _get_dataset_paths(args)
    ]
    publish_rows(_broker_from_args(spark, args), dataset_dfs)


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load both topics into the serving tables."""
    broker = _broker_from_args(spark, args)
    database = _database_from_args(spark, args)
    ingest(
        broker,
        database,
        args.state,
        starting=args.starting,
        interval=_get_trigger_interval(args),
    )


def _cmd_append(spark: SparkSession, args: Namespace) -> None:
    """Append the valid rows of a CSV export directly to its serving table."""
    append_export(
        spark,
        args.export,
        _DATASETS[args.dataset],
        _database_from_args(spark, args),
        args.header,
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute a dataset's dashboard from its serving table."""
    _write_or_show(
        compute_serving_dashboard(
            _database_from_args(spark, args), _DASHBOARDS[args.dataset]
        ),
        args,
    )


def _cmd_history(spark: SparkSession, args: Namespace) -> None:
    """Compute a dataset's metrics over its topic's full history."""
    _write_or_show(
        aggregate_topic_history(
            _broker_from_args(spark, args), _DASHBOARDS[args.dataset]
        ),
        args,
    )


def _cmd_live(spark: SparkSession, args: Namespace) -> None:
    """Update a view incrementally as records arrive."""
    view = TOPIC_VIEWS[args.view](_broker_from_args(spark, args))
    runner.supervise([view.start(args.state, _get_trigger_interval(args))])


def _cmd_read_live(spark: SparkSession, args: Namespace) -> None:
    """Read the current rows of a view maintained by `live`."""
    _write_or_show(
        TOPIC_VIEWS[args.view](_broker_from_args(spark, args)).read(args.state), args
    )


def _cmd_end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Publish a CSV export, load it into its serving table and compute its dashboard."""
    pipeline_args = (
        _broker_from_args(spark, args),
        _database_from_args(spark, args),
        args.state,
    )
    _write_or_show(
        export_to_dashboard(
            spark, args.export, _DASHBOARDS[args.dataset], *pipeline_args
        ),
        args,
    )


def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each row on a topic into a table seeded from historical data."""
    dataset = _DATASETS[args.dataset]
    history_df = _read_stored_rows(spark, args.history, dataset)
    records_df = _broker_from_args(spark, args).read(dataset.topic)
    _write_or_show(
        upsert_records(history_df, records_df, dataset, args.state).read(), args
    )


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing rows from a CSV export into a table seeded from historical data."""
    dataset = _DATASETS[args.dataset]
    history_df = _read_stored_rows(spark, args.history, dataset)
    export_df = read_export(spark, args.export, dataset, args.header)
    _write_or_show(
        insert_missing(history_df, export_df, dataset, args.state).read(), args
    )


def _cmd_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive deduplicated transactions, overwriting the date partitions they cover."""
    history_df = _read_stored_rows(spark, args.history, TRANSACTIONS)
    _write_or_show(
        build_archive_report(history_df, archive_transactions(history_df, args.state)),
        args,
    )


def _cmd_refresh_cost(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the daily cost table from the transaction topic."""
    table = DailyCostTable(
        _read_stored_rows(spark, args.history, TRANSACTIONS), args.state
    )
    table.follow(_broker_from_args(spark, args))
    _write_or_show(table.read(), args)


def _cmd_stage(spark: SparkSession, args: Namespace) -> None:
    """Stage a CSV export as numbered increments and show their publishing schedule."""
    lines_df = read_numbered_lines(spark, args.export)
    dataset = _DATASETS[args.dataset]
    _write_or_show(
        build_schedule(
            stage_increments(lines_df, dataset, args.into, args.rows, args.pause)
        ),
        args,
    )


def _cmd_send(spark: SparkSession, args: Namespace) -> None:
    """Publish a range of the increments written by `stage`."""
    staged_df = spark.read.parquet(f"{args.staged}/{args.dataset}/records")
    publish_increments(staged_df, _broker_from_args(spark, args), *args.increments)


def _cmd_repartition(spark: SparkSession, args: Namespace) -> None:
    """Copy both topics to a directory of new hash-partitioned topics."""
    repartition_topics(_broker_from_args(spark, args), args.into, args.partitions)


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Publish repairs for records dead-lettered by `ingest` in the same state directory."""
    dead_letters_df = read_dead_letters(spark, args.state)
    repairs_df = spark.read.parquet(args.repairs)
    _write_or_show(
        replay_repairs(
            dead_letters_df, repairs_df, _broker_from_args(spark, args), args.state
        ),
        args,
    )


def _cmd_rollback(spark: SparkSession, args: Namespace) -> None:
    """Remove orphaned blocks and their transactions from tables seeded from historical data."""
    if not (args.transactions and args.blocks):
        raise SystemExit("give both --transactions and --blocks")
    transactions_df, blocks_df = (
        _read_stored_rows(spark, path, dataset)
        for dataset, path in _get_dataset_paths(args)
    )
    chain = StoredChain(blocks_df, transactions_df, args.state)
    chain.roll_back()
    _write_or_show(chain.report(), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a snapshot."""
    _write_or_show(QUERIES[args.name](spark, args.snapshot), args)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Iterable[str]]
] = {
    "screen": (_cmd_screen, (*_DATASET_PATH_ARGS, "--into")),
    "publish": (_cmd_publish, ("dataset", "export", "--header", *_BROKER_ARGS)),
    "feed": (
        _cmd_feed,
        (*_DATASET_PATH_ARGS, "--max-rows", *_BROKER_ARGS, *_STREAM_ARGS),
    ),
    "replay": (_cmd_replay, (*_DATASET_PATH_ARGS, *_BROKER_ARGS)),
    "ingest": (
        _cmd_ingest,
        (*_BROKER_ARGS, *_DATABASE_ARGS, "--starting", *_STREAM_ARGS),
    ),
    "append": (_cmd_append, ("dataset", "export", "--header", *_DATABASE_ARGS)),
    "dashboard": (_cmd_dashboard, ("dataset", *_DATABASE_ARGS, "--output")),
    "history": (_cmd_history, ("dataset", *_BROKER_ARGS, "--output")),
    "live": (_cmd_live, ("view", *_BROKER_ARGS, *_STREAM_ARGS)),
    "read-live": (_cmd_read_live, ("view", *_BROKER_ARGS, "--state", "--output")),
    "end-to-end": (
        _cmd_end_to_end,
        ("dataset", "export", *_BROKER_ARGS, *_DATABASE_ARGS, "--state", "--output"),
    ),
    "upsert": (_cmd_upsert, ("dataset", *_BROKER_ARGS, *_MAINTENANCE_ARGS)),
    "backfill": (_cmd_backfill, ("dataset", "export", "--header", *_MAINTENANCE_ARGS)),
    "archive": (_cmd_archive, _MAINTENANCE_ARGS),
    "refresh-cost": (_cmd_refresh_cost, (*_BROKER_ARGS, *_MAINTENANCE_ARGS)),
    "stage": (
        _cmd_stage,
        ("dataset", "export", "--into", "--rows", "--pause", "--output"),
    ),
    "send": (_cmd_send, ("dataset", "--staged", "--increments", *_BROKER_ARGS)),
    "repartition": (_cmd_repartition, (*_BROKER_ARGS, "--into", "--partitions")),
    "repair": (_cmd_repair, ("--repairs", *_BROKER_ARGS, "--state", "--output")),
    "rollback": (_cmd_rollback, (*_DATASET_PATH_ARGS, "--state", "--output")),
    "query": (_cmd_query, ("name", "--snapshot", "--output")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weirflow", description="Chain ingest and analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries and what each is for.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
