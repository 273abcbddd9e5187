"""The command line: `python -m cartilha LAKE COMMAND ...`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartilha.lake import Lake
from cartilha.model import TARGET
from cartilha.operators.cleaning import get_latest_measures
from cartilha.plans import bronze, end_to_end, gold, quality, serving, silver, updates
from cartilha.runtime import build_session
from cartilha.sources.inputs import read_stream, load
from cartilha.streaming import files, lines, watchers
from cartilha.streaming.job import StreamJob

log = logging.getLogger("cartilha")

# Exit statuses, apart from those of a crash (1) and of wrong usage (2).
EXIT_GATE_FAILED = 3
EXIT_INPUT_MISSING = 4
EXIT_COPY_FAILED = 5

# Each stream's job and the input tables that it follows.
_STREAMS = {
    "latest-indicators": (lines.latest_indicators, ["indicator_lines"]),
    "state-trend": (lines.state_trend, ["indicator_lines"]),
    "integrated-feeds": (lines.integrated_feeds, ["indicator_lines", "target_lines"]),
    "daily-quality": (lines.daily_quality, ["indicator_lines"]),
    "below-target-alerts": (lines.below_target_alerts, ["indicator_lines"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return args.command(Lake(spark, args.lake), args) or 0
    except FileNotFoundError as error:
        log.error("%s", error)
        return EXIT_INPUT_MISSING


def _land(lake: Lake, args: argparse.Namespace) -> int:
    """Unpack a folder of downloaded ZIPs into Bronze."""
    return _copy_exit_code(bronze.run_landing(lake, args.downloads), "status")


def _ingest(lake: Lake, args: argparse.Namespace) -> int:
    """Copy the new and changed files of a drop folder into Bronze."""
    return _copy_exit_code(bronze.run_ingestion(lake, args.drop_folder), "outcome")


def _reconcile(lake: Lake, _: argparse.Namespace) -> None:
    """Compare Bronze with its ingestion records."""
    bronze.run_reconciliation(lake)


def _silver(lake: Lake, args: argparse.Namespace) -> None:
    """Clean and join the feed files in Bronze."""
    silver.run(lake, _silver_options(args))


def _update(lake: Lake, args: argparse.Namespace) -> int:
    """Carry a drop folder's new and revised files through Bronze, Silver and Gold."""
    return _copy_exit_code(updates.run(lake, args.drop_folder), "outcome")


def _upsert(lake: Lake, args: argparse.Namespace) -> None:
    """Merge the rates of a table of indicator lines into Silver."""
    delivered = load(lake.spark, args.tables, "indicator_lines")
    silver.upsert_rates(
        silver.get_latest_rate_updates(delivered),
        lake,
        unknown_is_miss=not args.keep_unknown,
    )


def _harmonize(lake: Lake, _: argparse.Namespace) -> None:
    """Rewrite the Silver files with one schema."""
    rewritten = lake.silver.harmonize()
    log.info("Rewrote %d rows of %s", rewritten, lake.silver.location)


def _gold(lake: Lake, _: argparse.Namespace) -> None:
    """Publish the analytical datasets from Silver."""
    gold.run(lake)


def _catalog(lake: Lake, args: argparse.Namespace) -> None:
    """Find every table under Silver and Gold, and register it."""
    serving.register_tables(lake, args.database)


def _sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a query over the lake's tables and save its result."""
    serving.register_tables(lake, args.database)
    serving.export_sql(lake, args.statement, args.database).rows.show(truncate=False)


def _quality(lake: Lake, _: argparse.Namespace) -> int:
    """Check all layers, and exit with status 3 if any check fails."""
    return _verdict(quality.run(lake))


def _run(lake: Lake, args: argparse.Namespace) -> int:
    """Run all layers in order, or the chosen ones."""
    statuses = []

    def load_bronze(into: Lake) -> None:
        if args.downloads:
            statuses.append(_land(into, args))
        if args.drop_folder:
            statuses.append(_ingest(into, args))

    options = _silver_options(args)
    gate = end_to_end.run(
        lake, load_bronze, args.layers, args.run_id, args.database, options
    )
    return max([*statuses, _verdict(gate) if gate else 0])


def _watch_drop(lake: Lake, args: argparse.Namespace) -> int:
    """Ingest files as they appear in a drop folder, keeping the newest edition of each."""
    _run_streaming_job(watchers.drop_folder(lake, args.drop_folder), args.every)
    return (
        0
        if files.get_failed_copies_table(lake).read_or_empty().isEmpty()
        else EXIT_COPY_FAILED
    )


def _watch_bronze(lake: Lake, args: argparse.Namespace) -> None:
    """Clean each feed file as it appears in Bronze."""
    _run_streaming_job(watchers.bronze(lake), args.every)


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Keep a table current as lines are added to the feed tables of a folder."""
    build, followed = _STREAMS[args.name]
    inputs = [read_stream(lake.spark, args.tables, name) for name in followed]
    if build is lines.below_target_alerts:
        inputs.append(
            get_latest_measures(load(lake.spark, args.tables, "target_lines"), TARGET)
        )
    _run_streaming_job(build(*inputs, lake), args.every)


def _run_streaming_job(job: StreamJob | watchers.Watcher, every: str | None) -> None:
    if every:
        job.start(every)
        job.lake.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _copy_exit_code(report: DataFrame, label: str) -> int:
    failed = report.filter(report[label] == bronze.FAILED).count()
    if failed:
        log.error("%d files could not be stored; the others were", failed)
    return EXIT_COPY_FAILED if failed else 0


def _verdict(gate: quality.Gate) -> int:
    gate.report.show(gate.passed + gate.failed + gate.skipped + 1, truncate=False)
    return 0 if gate.is_open else EXIT_GATE_FAILED


def _silver_options(args: argparse.Namespace) -> silver.SilverOptions:
    return silver.SilverOptions(
        args.whole_feed, args.decimal_comma, not args.keep_unknown
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartilha")
    parser.add_argument("lake", help="root folder or URI of the lake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def option(flag: str, purpose: str, **details: str) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(flag, help=purpose, **details)
        return holder

    switch = partial(option, action="store_true")
    database = option("--database", "catalog database", default=serving.DATABASE)
    interval = option("--every", "keep running at this interval, such as '1 minute'")
    unknown = switch(
        "--keep-unknown", "do not count a row without rate or target as below target"
    )
    cleaning = (
        switch("--whole-feed", "clean each feed as a whole, so that later files win"),
        switch("--decimal-comma", "accept numbers such as 85,5"),
        unknown,
    )

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        added.set_defaults(command=command)
        return added

    add(_land).add_argument(
        "downloads", help="folder of FEED.zip or FEED/NAME.zip files"
    )
    add(_ingest).add_argument("drop_folder")
    add(_reconcile)
    add(_silver, *cleaning)
    add(_update).add_argument("drop_folder")
    add(_upsert, unknown).add_argument(
        "tables", help="folder that holds indicator_lines.parquet"
    )
    add(_harmonize)
    add(_gold)
    add(_catalog, database)
    add(_sql, database).add_argument("statement")
    add(_quality)

    run = add(_run, *cleaning, database)
    run.add_argument("--downloads", help="folder of ZIPs to land first")
    run.add_argument("--drop-folder", help="folder of files to ingest first")
    run.add_argument(
        "--layers", nargs="+", choices=end_to_end.LAYERS, default=end_to_end.LAYERS
    )
    run.add_argument("--run-id", help="give the id of a stopped run to resume it")

    add(_watch_drop, interval).add_argument("drop_folder")
    add(_watch_bronze, interval)
    stream = add(_stream, interval)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("tables", help="folder that holds the feed tables")
    return parser
