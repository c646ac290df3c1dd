"""Command-line interface for building and updating the layers and running audits and reports on them."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from popstrata import registry, star
from popstrata.functions.missing import with_missing_as_null
from popstrata.plans import (
    archive,
    conversion,
    deliveries,
    delta,
    export,
    fetch,
    incremental,
    inventory,
    medallion,
)
from popstrata.plans.inputs import Extracts, RawCsvFiles
from popstrata.plans.silver import read_silver
from popstrata.quality.star_checks import check_star
from popstrata.schemas import SOURCE_TABLES
from popstrata.session import MissingDeltaError, build_session, session_settings
from popstrata.sources.extracts import read_datasets, read_source
from popstrata.sources.files import scan_storage
from popstrata.sources.lake import LOCATIONS, Lake
from popstrata.sources.live_table import stale_folders
from popstrata.sources.responses import read_landed_responses
from popstrata.sources.stats_service import HttpStatsClient
from popstrata.sources.storage import Location, MissingInputError
from popstrata.streaming import first_stats, ingest, statistics

# Job name -> (streaming job class, static tables it needs in addition to its streams).
_STREAMING_JOBS = {
    "file_ingest": (ingest.FileIngest, ()),
    "csv_folder": (ingest.CsvFolderIngest, ()),
    "silver_videos": (ingest.SilverVideos, ()),
    "enriched_videos": (statistics.EnrichedVideos, ("videos",)),
    "group_totals": (statistics.GroupTotals, ("videos", "groups")),
    "fetch_health": (statistics.FetchHealth, ()),
    "view_milestones": (statistics.ViewMilestones, ()),
    "first_stats": (first_stats.FirstStats, ()),
}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


class VerificationError(RuntimeError):
    """Raised when the stored layers fail their consistency checks."""


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} isn't of the form NAME=VALUE")
    return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _lake(args: Namespace) -> Lake:
    locations = {name: getattr(args, name) for name in LOCATIONS if getattr(args, name)}
    if args.lake:
        return replace(Lake.under(args.lake, args.table_format), **locations)
    if len(locations) < len(LOCATIONS):
        raise UsageError(
            "Give --lake, or each of "
            + ", ".join(f"--{name}" for name in LOCATIONS)
            + "."
        )
    return Lake(**locations, table_format=args.table_format)


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Build Silver, the enriched videos, Gold and the exports, or only the selected stages."""
    lake = _lake(args)
    if args.data_dir:
        inputs = Extracts(spark, args.data_dir, lake)
    else:
        inputs = RawCsvFiles(
            scan_storage(spark, lake, ["bronze"]), lake, dict(args.table)
        )
    medallion.run_stages(
        spark, inputs, lake, args.stage or medallion.STAGES, args.resume
    )
    medallion.layer_contents(spark, lake).show(truncate=False)


def _run_incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Apply an incremental load of records and responses to Silver, Gold and the exports, preserving existing ids."""
    changed = deliveries.apply_load(
        spark, _lake(args), deliveries.read_load(spark, args.load)
    )
    print(
        f"Published what is new in {', '.join(changed)}."
        if changed
        else "The load holds nothing new."
    )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check that the stored Silver tables, star schema and exports are consistent, and fail if they aren't."""
    results = check_star(spark, _lake(args))
    results.orderBy("table_name", "check_name").show(truncate=False)
    if n_failed := results.filter("n_failed > 0").count():
        raise VerificationError(f"{n_failed} of the checks failed.")


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert each layer's CSV files to tables of string columns, stored alongside the source files."""
    lake = _lake(args)
    files_df = (
        read_source(spark, args.data_dir, "stored_files")
        if args.data_dir
        else scan_storage(spark, lake)
    )
    conversion.convert_files(files_df, lake).show(truncate=False)


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Load every CSV file in the layer directories, including hidden ones, or report why it can't be loaded."""
    results = inventory.take_inventory(spark, _lake(args))
    results.groupBy("container", "status").count().orderBy("container", "status").show()


def _delta(spark: SparkSession, args: Namespace) -> None:
    """Write the Silver datasets and the converted CSV files as Delta tables."""
    files_df = read_source(spark, args.data_dir, "stored_files")
    delta.write_delta_layers(
        read_datasets(spark, args.data_dir), files_df, _lake(args)
    ).show(truncate=False)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the response log into its daily archive, dropping duplicates and old superseded calls."""
    lake = _lake(args)
    log = (
        read_source(spark, args.data_dir, "stats_responses")
        if args.data_dir
        else read_landed_responses(spark, lake)
    )
    archive.ResponseArchive(spark, lake, log.schema).add(log, args.keep_from).groupBy(
        "kept_as"
    ).count().show()


def _fetch_statistics(spark: SparkSession, args: Namespace) -> None:
    """Fetch statistics for the Silver videos that still need them, within today's API quota."""
    lake = _lake(args)
    today = datetime.now(UTC).date()
    limits = fetch.ServiceLimits(
        args.calls_per_day,
        args.calls_per_second,
        args.keys_per_call,
        args.connections,
        args.attempts_per_key,
    )
    client = HttpStatsClient(args.endpoint, args.secret_variable)
    n_keys = fetch.run_daily_fetch(
        read_silver(spark, lake, "music_videos"),
        lake,
        client,
        limits,
        args.since,
        today,
    )
    print(f"Asked for {n_keys} videos.")
    if n_abandoned := lake.read_table(spark, "audit", fetch.ABANDONED).count():
        audit_path = lake.path("audit", fetch.ABANDONED)
        print(
            f"Gave up on {n_abandoned}, which {audit_path} lists. Raise --attempts-per-key to try them again."
        )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of video records or responses into its target table."""
    lake = _lake(args)
    batch_df = spark.read.schema(SOURCE_TABLES[args.table]).parquet(args.load)
    if args.table == "music_videos":
        table = incremental.merged_videos_table(spark, lake)
        incremental.merge_videos(table, with_missing_as_null(batch_df), args.load_no)
    else:
        table = incremental.video_stats_table(spark, lake)
        incremental.upsert_stats(table, batch_df, args.load_no)
    print(f"The table holds {table.read().count()} rows.")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of responses to the live fact table, summarize the changes, and update Gold and its exports."""
    lake = _lake(args)
    batch_df = spark.read.schema(SOURCE_TABLES["stats_responses"]).parquet(args.load)
    videos = lake.read_table(spark, "gold", star.VIDEOS).withColumnRenamed(
        "lien_video", "video"
    )
    live_facts = incremental.LiveFacts(
        lake, videos, lake.read_table(spark, "gold", star.GROUPS)
    )
    if args.load_no == 1:
        live_facts.build(batch_df)
    else:
        live_facts.refresh(batch_df, args.load_no).groupBy("change_kind").count().show()
    if not args.live_only:
        live_facts.publish()


def _reimport(spark: SparkSession, args: Namespace) -> None:
    """Read the lake's CSV exports of facts and videos back into a typed table."""
    print(f"Read {export.reimport_own_exports(spark, _lake(args)).count()} records.")


def _list_stale_folders(spark: SparkSession, args: Namespace) -> None:
    """List stale live-table data directories from earlier runs that can be deleted. Stop all writers first."""
    lake = _lake(args)
    for layer in (Location(spark, getattr(lake, name)) for name in LOCATIONS):
        for folder in stale_folders(layer) if layer.exists() else ():
            print(folder)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files under <landing>/<source table>; csv_folder reads CSV files."""
    lake = _lake(args)
    readers = {
        "videos": lambda: read_silver(spark, lake, "music_videos"),
        "groups": lambda: lake.read_table(spark, "gold", star.GROUPS),
    }
    job_class, static_tables = _STREAMING_JOBS[args.job]
    job = job_class(spark, lake, *(readers[name]() for name in static_tables))
    if args.every:
        job.start(args.landing, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.landing)
        job.result().show(truncate=40)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a job, audit, report or model by name, and show or write its result."""
    query = registry.queries()[args.name]
    lake = _lake(args) if args.lake or args.gold or args.stored else None
    options = {"lake": lake} if "lake" in inspect.signature(query).parameters else {}
    with session_settings(spark, lake.settings() if args.stored else {}):
        result = query(spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=40)


def _list_queries() -> None:
    for name, query in sorted(registry.queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    location_group = parser.add_argument_group("locations")
    location_group.add_argument(
        "--lake", metavar="URI", help="folder under which the four locations below lie"
    )
    for name in LOCATIONS:
        location_group.add_argument(
            f"--{name}", metavar="URI", help=f"default: <lake>/{name}"
        )
    location_group.add_argument(
        "--table-format", choices=["parquet", "delta"], default="parquet"
    )
    spark_group = parser.add_argument_group("Spark")
    spark_group.add_argument("--master", help="default: the one given to spark-submit")
    spark_group.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("popstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    common = _build_common_parser()
    subparsers.add_parser(
        "list", help="Name everything that the command query can run."
    )

    def add_command(name: str, handler) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command("run", _run_pipeline)
    run.add_argument(
        "--data-dir",
        help="folder of Parquet extracts; default: read the CSV files in Bronze",
    )
    run.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="DATASET=TABLE_NAME",
    )
    run.add_argument(
        "--stage",
        choices=medallion.STAGES,
        action="append",
        help="default: all of them",
    )
    run.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )

    add_command("verify", _verify)
    add_command("reimport", _reimport)
    add_command("stale", _list_stale_folders)
    add_command("inventory", _inventory)

    deliver = add_command("deliver", _run_incremental_load)
    deliver.add_argument(
        "--load",
        required=True,
        metavar="URI",
        help="folder with the load's Parquet extracts",
    )

    add_command("delta", _delta).add_argument(
        "--data-dir", required=True, help="folder of Parquet extracts"
    )

    compact = add_command("compact", _compact)
    compact.add_argument(
        "--data-dir",
        help="folder with stats_responses.parquet; default: the answers in Bronze",
    )
    compact.add_argument(
        "--keep-from",
        required=True,
        type=_parse_timestamp,
        help="UTC day or time from which all calls stay",
    )

    convert = add_command("convert", _convert)
    convert.add_argument(
        "--data-dir",
        help="folder with stored_files.parquet; default: the files in the layers",
    )

    harvest = add_command("harvest", _fetch_statistics)
    limits = fetch.ServiceLimits()
    harvest.add_argument("--endpoint", required=True, metavar="URL")
    harvest.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="first day of this harvest",
    )
    harvest.add_argument(
        "--secret-variable", default=HttpStatsClient.secret_variable, metavar="NAME"
    )
    harvest.add_argument("--calls-per-day", type=int, default=limits.calls_per_day)
    harvest.add_argument(
        "--calls-per-second", type=float, default=limits.calls_per_second
    )
    harvest.add_argument("--keys-per-call", type=int, default=limits.keys_per_call)
    harvest.add_argument(
        "--attempts-per-key", type=int, default=limits.attempts_per_key
    )
    harvest.add_argument("--connections", type=int, default=limits.connections)

    merge = add_command("merge", _merge)
    refresh = add_command("refresh", _refresh)
    merge.add_argument("table", choices=["music_videos", "stats_responses"])
    refresh.add_argument(
        "--live-only",
        action="store_true",
        help="leave Gold and the exports to a later refresh",
    )
    for load_parser in (merge, refresh):
        load_parser.add_argument(
            "--load", required=True, metavar="URI", help="Parquet file or folder"
        )
        load_parser.add_argument(
            "--load-no",
            required=True,
            type=int,
            help="counts from 1; an applied load is ignored",
        )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--landing", required=True, metavar="URI")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=registry.queries(), metavar="NAME", help="see the command list"
    )
    query.add_argument("--data-dir", help="folder of Parquet extracts")
    query.add_argument(
        "--stored",
        action="store_true",
        help="read the lake's Silver and Gold, not derive them",
    )
    query.add_argument(
        "--out", metavar="URI", help="new folder for the result as Parquet"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="rows to show without --out"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("popstrata").setLevel(logging.INFO)
    needs_delta = "delta" in (args.command, args.table_format)
    try:
        args.action(build_session(args.master, dict(args.conf), needs_delta), args)
    except (
        UsageError,
        VerificationError,
        MissingInputError,
        MissingDeltaError,
        medallion.StageError,
    ) as error:
        print(f"popstrata: {error}", file=sys.stderr)
        return 1
    return 0
