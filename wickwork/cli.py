"""Load, upsert, check and chart one-minute market bars with Apache Spark."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.jobs import chain, loading, serving, validation
from wickwork.operators.candles import build_candles, sort_by_time
from wickwork.operators.keyed import Policy
from wickwork.operators.members import MemberSet, make_member_set
from wickwork.operators.message_shapes import infer_message_schema
from wickwork.operators.messages import FLAT_PATH, get_latest_bars_for_symbols
from wickwork.operators.quality import DEFAULT_SUITE, Suite
from wickwork.plans.index import discover_queries
from wickwork.session import build_session
from wickwork.sources.catalog import Address, read_snapshot
from wickwork.sources.dataset import Workspace
from wickwork.sources.files import Files
from wickwork.sources.history_files import read_history
from wickwork.sources.landing import LandingTable, append_to_database
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import BrokerTopic, FolderTopic, Start, Topic
from wickwork.streaming.candles import CandleTable, stream_candlesticks
from wickwork.streaming.envelopes import DeleteReport, stream_envelopes
from wickwork.streaming.live_chain import stream_feed
from wickwork.streaming.runner import StreamSettings
from wickwork.streaming.upserts import stream_upsert

Command = Callable[[SparkSession, Namespace], int | None]

_OPTIONS = {
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the job's time; repeat it to retry",
    },
    "--candles": {"help": "name of the candle table that follows the served table"},
    "--candles-folder": {"help": "folder of the candle table"},
    "--checkpoint": {"help": "shared folder for the stream's progress"},
    "--data": {"help": "folder with one <table>.parquet per input table"},
    "--drain": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "--every": {"default": StreamSettings.every, "help": "period between batches"},
    "--except": {
        "action": "store_true",
        "dest": "inverted",
        "help": "take all other symbols",
    },
    "--extract": {"help": "name of the managed table to replace"},
    "--folder": {
        "help": "folder of the served table; registers it if the catalog lacks it"
    },
    "--history": {
        "help": "CSV files, in symbol=<ticker> folders unless --symbol is given"
    },
    "--jdbc": {
        "nargs": 2,
        "metavar": ("URL", "TABLE"),
        "help": "also insert the new rows there",
    },
    "--landing": {"help": "folder of the landing table"},
    "--load-id": {"help": "name of this load; repeat it to retry"},
    "--log": {"help": "folder that keeps a record of every run"},
    "--name": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
    "--new": {"help": "Parquet snapshot of the landing table as it is"},
    "--old": {"help": "Parquet snapshot of the landing table as it was"},
    "--out": {"help": "new folder for the result; without it the first rows are shown"},
    "--path": {"default": FLAT_PATH, "help": "where the row stands within a message"},
    "--policy": {
        "type": Policy,
        "choices": list(Policy),
        "default": Policy.NEWEST,
        "help": "whether the incoming or the newest version of a record stays",
    },
    "--prefix": {"help": "prefix of the table names"},
    "--quarantine": {"help": "folder for rejected input"},
    "--replies": {"help": "Parquet log of the feed's replies"},
    "--report": {"help": "folder for the list of the records that the job has found"},
    "--sample": {
        "help": "file with one sample message, which gives the stream its schema"
    },
    "--servers": {
        "help": "Kafka brokers; makes --topic a topic name instead of a folder"
    },
    "--start": {
        "type": Start,
        "choices": list(Start),
        "default": Start.LATEST,
        "help": "where in the topic the very first start begins; by default at its end",
    },
    "--suite": {
        "type": Path,
        "help": "local JSON file of a suite; by default the standing one",
    },
    "--symbol": {"help": "the symbol that all given files belong to"},
    "--symbols": {"nargs": "+", "help": "the symbols to chart"},
    "--table": {"help": "catalog name of the served table"},
    "--topic": {"help": "folder of change messages"},
    "--workspace": {"help": "folder for all tables of the chain"},
}


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Append CSV history to the landing table, mapping columns by header name."""
    files_df = read_history(spark, args.history, args.symbol)
    landing = LandingTable(spark, args.landing)
    _mirror_to_jdbc(
        loading.load_downloads(files_df, landing, args.quarantine, args.at), args
    )


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Append the feed's replies to the landing table."""
    replies_df = spark.read.parquet(args.replies)
    landing = LandingTable(spark, args.landing)
    _mirror_to_jdbc(
        loading.ingest_feed(replies_df, landing, args.quarantine, args.load_id), args
    )


def publish_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish the changes between two landing snapshots to the change topic."""
    old_df = spark.read.parquet(args.old)
    new_df = spark.read.parquet(args.new)
    loading.publish_changes(old_df, new_df, _build_topic(args), args.report, args.at)


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create the served table from the landing table."""
    landing = LandingTable(spark, _require_existing_folder(spark, args.landing))
    table = ServedTable(spark, Address(args.table, args.folder))
    serving.bootstrap(landing.read(), table, args.at)


def resync(spark: SparkSession, args: Namespace) -> None:
    """Merge the landing table into the served table without overwriting newer versions."""
    landing = LandingTable(spark, _require_existing_folder(spark, args.landing))
    table = ServedTable(
        spark, Address(args.table, _require_existing_folder(spark, args.folder))
    )
    serving.resync(landing.read(), table, args.report, args.at)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the served table against the landing table and report counts per symbol."""
    landing = LandingTable(spark, _require_existing_folder(spark, args.landing))
    served_df = read_snapshot(spark, _register_table(spark, args))
    _write_or_show(
        serving.reconcile(landing.read(), served_df, args.report, args.at), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream upserts from the change topic into the served table and an optional candle table."""
    if bool(args.candles) != bool(args.candles_folder):
        raise SystemExit("--candles and --candles-folder go together.")
    topic = _build_topic(args)
    table = ServedTable(spark, Address(args.table, args.folder))
    settings = _settings(args)
    options = {"path": args.path, "start": args.start, "policy": args.policy}
    if args.sample:
        sample = spark.read.text(args.sample, wholetext=True).first()["value"]
        options["schema"] = infer_message_schema(spark, sample, args.path)
    if args.candles:
        candle_table = CandleTable(spark, Address(args.candles, args.candles_folder))
        streaming_query = stream_candlesticks(
            spark, topic, table, candle_table, args.quarantine, settings, **options
        )
    else:
        streaming_query = stream_upsert(
            spark, topic, table, args.quarantine, settings, **options
        )
    streaming_query.awaitTermination()


def stream_nested(spark: SparkSession, args: Namespace) -> None:
    """Stream upserts from nested change messages into the served table and report deletes."""
    table = ServedTable(spark, Address(args.table, args.folder))
    deletes = DeleteReport(spark, Address(f"{args.table}_deletes", args.report))
    stream_envelopes(
        spark,
        _build_topic(args),
        table,
        deletes,
        args.quarantine,
        _settings(args),
        args.start,
    ).awaitTermination()


def stream_chain(spark: SparkSession, args: Namespace) -> None:
    """Stream feed replies through the landing table and folder topic into the served table."""
    landing = LandingTable(spark, args.landing)
    topic = FolderTopic(args.topic)
    table = ServedTable(spark, Address(args.table, args.folder))
    stream_feed(
        spark, args.replies, landing, topic, table, args.quarantine, _settings(args)
    ).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the served table's small files and drop superseded rows. Stop its stream first."""
    ServedTable(
        spark, Address(args.table, _require_existing_folder(spark, args.folder))
    ).compact()
    if args.candles:
        _open_candle_table(spark, args).compact()


def check(spark: SparkSession, args: Namespace) -> int:
    """Run a quality suite on a table and record the run. Exits with 1 if the suite fails."""
    suite = (
        Suite.from_dict(json.loads(args.suite.read_text()))
        if args.suite
        else DEFAULT_SUITE
    )
    log = validation.ValidationLog(spark, Address(f"{args.table}_validation", args.log))
    results_df = validation.run_checkpoint(
        spark, _register_table(spark, args), suite, args.at, log
    )
    results_df.orderBy("rule_no").show(len(suite.rules) + 1, truncate=False)
    return 0 if results_df.first()["suite_success"] else 1


def table_candles(spark: SparkSession, args: Namespace) -> None:
    """Compute candlesticks from the served table."""
    served_df = read_snapshot(spark, _register_table(spark, args))
    bars_df = served_df.filter(_build_symbol_filter(args).holds(F.col("symbol")))
    _write_or_show(sort_by_time(build_candles(bars_df)), args)


def live_candles(spark: SparkSession, args: Namespace) -> None:
    """Aggregate candlesticks from the candle table maintained by a stream."""
    _write_or_show(
        _open_candle_table(spark, args).sheet(_build_symbol_filter(args)), args
    )


def topic_candles(spark: SparkSession, args: Namespace) -> None:
    """Compute candlesticks directly from a folder topic."""
    bars_df = get_latest_bars_for_symbols(
        FolderTopic(args.topic).read(spark), args.symbols
    )
    _write_or_show(sort_by_time(build_candles(bars_df)), args)


def refresh_extract(spark: SparkSession, args: Namespace) -> None:
    """Replace the dashboard's extract with a full copy of the served table."""
    served_df = read_snapshot(spark, _register_table(spark, args))
    serving.refresh_extract(served_df, args.extract, args.log, args.at)


def run_chain(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from CSV history to candlesticks, with quality checks."""
    files_df = read_history(spark, args.history, args.symbol)
    workspace = Workspace(args.workspace, args.prefix)
    _write_or_show(
        chain.run_chain(files_df, workspace, args.at, loading.load_downloads), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


# Maps each command to its (required, optional) flags.
_COMMANDS: dict[Command, tuple[str, str]] = {
    load_history: ("--history --landing --quarantine --at", "--symbol --jdbc"),
    ingest_feed: ("--replies --landing --quarantine --load-id", "--jdbc"),
    publish_changes: ("--old --new --topic --report --at", "--servers"),
    bootstrap: ("--landing --table --folder --at", ""),
    resync: ("--landing --table --folder --report --at", ""),
    reconcile: ("--landing --table --report --at", "--folder --out"),
    stream: (
        "--topic --table --folder --checkpoint --quarantine",
        "--servers --sample --path --start --policy --every --drain --candles --candles-folder",
    ),
    stream_nested: (
        "--topic --table --folder --checkpoint --quarantine --report",
        "--servers --start --every --drain",
    ),
    stream_chain: (
        "--replies --landing --topic --table --folder --checkpoint --quarantine",
        "--every --drain",
    ),
    compact: ("--table --folder", "--candles --candles-folder"),
    check: ("--table --log --at", "--folder --suite"),
    table_candles: ("--table --symbols", "--folder --except --out"),
    live_candles: ("--candles --candles-folder --symbols", "--except --out"),
    topic_candles: ("--topic --symbols", "--out"),
    refresh_extract: ("--table --extract --log --at", "--folder"),
    run_chain: ("--history --workspace --prefix --at", "--symbol --out"),
    query: ("--name --data", "--out"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="wickwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (required, optional) in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for flag in required.split():
            subparser.add_argument(flag, required=True, **_OPTIONS[flag])
        for flag in optional.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
    args = parser.parse_args(argv)
    return args.command(spark or build_session(), args) or 0


def _register_table(spark: SparkSession, args: Namespace) -> str:
    if args.folder:
        ServedTable(
            spark, Address(args.table, _require_existing_folder(spark, args.folder))
        )
    return args.table


def _require_existing_folder(spark: SparkSession, folder: str) -> str:
    """Exit if ``folder`` is missing, since a mistyped path would silently create an empty table."""
    if not Files(spark).exists(folder):
        raise SystemExit(f"There is no table at {folder}.")
    return folder


def _open_candle_table(spark: SparkSession, args: Namespace) -> CandleTable:
    if not args.candles_folder:
        raise SystemExit("--candles and --candles-folder go together.")
    return CandleTable(
        spark,
        Address(args.candles, _require_existing_folder(spark, args.candles_folder)),
    )


def _build_symbol_filter(args: Namespace) -> MemberSet:
    return (
        ~make_member_set(*args.symbols, None)
        if args.inverted
        else make_member_set(*args.symbols)
    )


def _settings(args: Namespace) -> StreamSettings:
    return StreamSettings(
        f"upsert {args.table}", args.checkpoint, args.every, args.drain
    )


def _mirror_to_jdbc(loaded_df: DataFrame, args: Namespace) -> None:
    if args.jdbc:
        append_to_database(loaded_df, *args.jdbc)


def _build_topic(args: Namespace) -> Topic:
    return (
        BrokerTopic(args.servers, args.topic)
        if args.servers
        else FolderTopic(args.topic)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)
