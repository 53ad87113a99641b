"""Run the lakehouse's jobs and named queries. The exit status is 1 if a gate or a job fails."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.analytics.rates import load_offence_rates
from tallyhouse.analytics.report import write_analysis_report
from tallyhouse.catalog import get_named_queries
from tallyhouse.errors import TallyhouseError
from tallyhouse.history.repair import MERGES, repair_history
from tallyhouse.plans.bronze import load_bronze
from tallyhouse.plans.inference import preview_columns
from tallyhouse.plans.inspection import profile_columns
from tallyhouse.plans.landing import land_downloads, land_folder, restore_archive
from tallyhouse.plans.monthly import load_monthly
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.silver import backfill_silver, load_silver, rerun_silver
from tallyhouse.quality.gates import gate_bronze, gate_quality, gate_silver
from tallyhouse.quality.reconciliation import snapshot_sizes
from tallyhouse.schema import (
    ANALYSIS_YEAR,
    BRONZE_SCHEMA,
    CONTEXT_TABLE_SCHEMAS,
    DOWNLOADS_SCHEMA,
    SILVER_SCHEMA,
    Expectations,
    SourceMetadata,
)
from tallyhouse.session import build_session
from tallyhouse.sources.lake import Archive, Lake, open_layers, register_views
from tallyhouse.streaming.job import read_parquet_stream
from tallyhouse.streaming.loads import RawZoneLoader, SilverLoader, VaultLoader
from tallyhouse.streaming.monitors import (
    FileQualityMonitor,
    StateMonthTotalsMonitor,
    FileVersionMonitor,
)
from tallyhouse.vault.build import load_vault
from tallyhouse.vault.mart import load_state_mart
from tallyhouse.vault.validation import gate_vault

# Monitor name -> (monitor class, input schema).
MONITORS = {
    "versions": (FileVersionMonitor, DOWNLOADS_SCHEMA),
    "file-quality": (FileQualityMonitor, SILVER_SCHEMA),
    "state-totals": (StateMonthTotalsMonitor, BRONZE_SCHEMA),
}

ARGUMENTS = {
    "archive": {"help": "folder with one Parquet table per layer"},
    "fetched": {
        "help": "folder of fetched files, or a table of downloads named *.parquet"
    },
    "name": {"choices": CONTEXT_TABLE_SCHEMAS},
    "parquet": {"help": "the table's Parquet file or folder"},
    "query": {
        "choices": get_named_queries(),
        "metavar": "query",
        "help": "see the list command",
    },
    "statement": {"help": "Spark SQL over the views bronze, silver and quarantine"},
    "stream": {"choices": ["bronze", "silver", "vault", *MONITORS]},
    "table": {"choices": MERGES},
    "--arrivals": {
        "help": "folder in which Parquet files arrive; not for the bronze stream"
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time to record (default: now)",
    },
    "--date": {"help": "ingestion date (default: the newest)"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--lenient": {
        "action": "store_false",
        "dest": "strict",
        "help": "only record failed checks",
    },
    "--state-stores": {"type": int, "help": "of a monitor, fixed at its first start"},
    "--year": {"type": int, "default": ANALYSIS_YEAR},
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Gates also accept ``--date``, ``--lenient`` and ``Expectations`` fields."""

    help: str
    run: Callable[[Lake, Namespace], DataFrame]
    arguments: Sequence[str] = ()
    gate: bool = False


def _run_restore(lake: Lake, args: Namespace) -> DataFrame:
    restore_archive(Archive(lake.spark, args.archive), lake)
    return snapshot_sizes(lake)


def _run_land(lake: Lake, args: Namespace) -> DataFrame:
    if args.fetched.rstrip("/").endswith(".parquet"):
        return land_downloads(lake.spark.read.parquet(args.fetched), lake)
    return land_folder(args.fetched, lake)


def _run_context(lake: Lake, args: Namespace) -> DataFrame:
    return lake.replace_context(args.name, lake.spark.read.parquet(args.parquet))


def _run_stream(lake: Lake, args: Namespace) -> DataFrame:
    root = lake.folder(f"streams/{args.stream}")

    def read_source(schema: StructType) -> DataFrame:
        if not args.arrivals:
            raise TallyhouseError(f"The {args.stream} stream needs --arrivals.")
        return read_parquet_stream(lake.spark, args.arrivals, schema)

    if args.stream == "bronze":
        job = RawZoneLoader(lake)
        stream_df = lake.raw.arrivals()
    elif args.stream == "silver":
        job = SilverLoader(lake)
        stream_df = read_source(BRONZE_SCHEMA)
    elif args.stream == "vault":
        job = VaultLoader(lake.spark, root)
        stream_df = read_source(SILVER_SCHEMA)
    else:
        monitor_cls, schema = MONITORS[args.stream]
        job = monitor_cls(lake.spark, root, args.state_stores)
        stream_df = read_source(schema)
    job.start(stream_df, args.every).awaitTermination()
    return job.result()


def _run_sql(lake: Lake, args: Namespace) -> DataFrame:
    register_views(lake if lake.silver.dates() else open_layers(lake.spark, lake.root))
    return lake.spark.sql(args.statement)


COMMANDS = {
    "restore": Command("unpack an archive into the lake", _run_restore, ["archive"]),
    "land": Command(
        "store fetched files in the raw zone, with manifests", _run_land, ["fetched"]
    ),
    "context": Command(
        "replace the census or the map of links", _run_context, ["name", "parquet"]
    ),
    "peek": Command(
        "show each raw file's columns with their inferred types and first five values",
        lambda lake, args: preview_columns(lake.raw.release(args.date).passages).sort(
            "file_id", "position"
        ),
        ["--date"],
    ),
    "profile-raw": Command(
        "describe the columns of a raw release",
        lambda lake, args: profile_columns(
            lake.raw.release(args.date).passages
        ).orderBy("position"),
        ["--date"],
    ),
    "bronze": Command(
        "load a raw release into bronze",
        lambda lake, args: load_bronze(lake, args.date, args.clock),
        ["--date", "--clock"],
    ),
    "validate-bronze": Command(
        "check a bronze snapshot for lineage and rows",
        lambda lake, args: gate_bronze(lake, lake, args.date, args.strict),
        ["--date", "--lenient"],
    ),
    "silver": Command(
        "convert a bronze snapshot to silver and quarantine",
        lambda lake, args: load_silver(lake.bronze, lake, args.date),
        ["--date"],
    ),
    "backfill": Command(
        "convert every bronze snapshot that silver lacks",
        lambda lake, args: backfill_silver(lake.bronze, lake),
    ),
    "rerun": Command(
        "rebuild one silver snapshot and show what changed",
        lambda lake, args: rerun_silver(lake.bronze, lake, args.date),
        ["--date"],
    ),
    "validate-silver": Command(
        "check a silver snapshot against its bronze",
        lambda lake, args: gate_silver(lake, lake, args.date, args.strict),
        ["--date", "--lenient"],
    ),
    "quality": Command(
        "run the ten quality checks and write their report",
        lambda lake, args: gate_quality(
            lake, lake, args.date, args.strict, _read(Expectations, args), args.clock
        ),
        ["--clock"],
        gate=True,
    ),
    "vault": Command(
        "build the vault of a silver snapshot",
        lambda lake, args: load_vault(lake.silver, lake, args.date),
        ["--date"],
    ),
    "validate-vault": Command(
        "run the vault's 26 assertions",
        lambda lake, args: gate_vault(
            lake.silver, lake, args.date, args.strict, _read(Expectations, args)
        ),
        gate=True,
    ),
    "refresh": Command(
        "run, or resume, every step from raw files to a validated vault",
        lambda lake, args: refresh(
            lake, args.date, args.clock, args.strict, _read(Expectations, args)
        ),
        ["--clock"],
        gate=True,
    ),
    "mart": Command(
        "total a vault by state, offence type and month",
        lambda lake, args: load_state_mart(lake, args.date),
        ["--date"],
    ),
    "merge": Command(
        "merge new silver snapshots into a history table",
        lambda lake, args: MERGES[args.table](lake.silver, lake),
        ["table"],
    ),
    "repair": Command(
        "rebuild the silver dates that do not match bronze, and the history built on them",
        lambda lake, args: repair_history(lake.bronze, lake),
    ),
    "rates": Command(
        "store a silver snapshot's yearly offence rates per 100,000 inhabitants",
        lambda lake, args: load_offence_rates(lake, lake, args.date),
        ["--date"],
    ),
    "monthly": Command(
        "build the analysts' table of one year from a raw release",
        lambda lake, args: load_monthly(lake, args.date, args.year, args.clock),
        ["--date", "--year", "--clock"],
    ),
    "report": Command(
        "store the exploratory analysis of the monthly table",
        lambda lake, args: write_analysis_report(
            lake.monthly, lake.folder("reports/analysis")
        ),
    ),
    "stream": Command(
        "run or resume a stream",
        _run_stream,
        ["stream", "--arrivals", "--every", "--state-stores"],
    ),
    "query": Command(
        "run a named query on a lake or an archive",
        lambda lake, args: get_named_queries()[args.query](lake.spark, lake.root),
        ["query"],
    ),
    "sql": Command(
        "run SQL on the newest release of a lake or an archive", _run_sql, ["statement"]
    ),
}


def _add_dataclass_options(settings_cls: type, parser: argparse.ArgumentParser) -> None:
    """Add an option for each field of a dataclass."""
    for field in fields(settings_cls):
        option = "--" + field.name.replace("_", "-")
        parser.add_argument(
            option, type=field.type, default=field.default, help="(%(default)s)"
        )


def _read(settings_cls: type, args: Namespace):
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="list the named queries")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.help, description=command.help
        )
        subparser.add_argument("root", help="the lake's folder")
        for argument in [
            *command.arguments,
            *(["--date", "--lenient"] if command.gate else []),
        ]:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        if command.gate:
            _add_dataclass_options(Expectations, subparser)
        _add_dataclass_options(SourceMetadata, subparser)
        subparser.add_argument(
            "--out", help="store the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="rows to print (%(default)s)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    lake = Lake(build_session(), args.root, _read(SourceMetadata, args))
    try:
        result = COMMANDS[args.command].run(lake, args)
    except TallyhouseError as error:
        print(error, file=sys.stderr)
        return 1
    if args.out:
        result.write.parquet(args.out, mode="errorifexists", compression="zstd")
    else:
        result.show(args.show, truncate=80)
    return 0
