"""Command-line interface. Long lists of options can be stored in a file, one per line, and passed as ``@file``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.functions.delimited import DELIMITER
from arrivalcast.functions.filenames import EXTENSION
from arrivalcast.models.fitting import SMOOTHS
from arrivalcast.operators.deliveries import GATE_OPEN
from arrivalcast.plans.archive import QUARANTINED, ForecastArchive
from arrivalcast.plans.daily import DailyJob, RunResult
from arrivalcast.plans.intake import Intake
from arrivalcast.plans.sync import VersionedCountStore
from arrivalcast.queries.catalog import named_queries
from arrivalcast.settings import (
    DEFAULT_POLICY,
    HISTORY_START,
    HORIZON_DAYS,
    HistoryWindow,
    StaffingPolicy,
)
from arrivalcast.sources.inbound import InboundFolder
from arrivalcast.sources.landing import land_inbound
from arrivalcast.storage.backstage import StagingArea
from arrivalcast.storage.reports import ReportStore


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit status is 1 if a delivery failed validation or a report was quarantined."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("arrivalcast").setLevel(logging.INFO)
    return options.command(options)


def _run_daily(options: argparse.Namespace) -> int:
    return _summarize_results(
        [_build_daily_job(options).run(_get_spark_session(), options.as_of)]
    )


def _run_backfill(options: argparse.Namespace) -> int:
    return _summarize_results(
        _build_daily_job(options).backfill(
            _get_spark_session(), options.first, options.last
        )
    )


def _run_intake(options: argparse.Namespace) -> int:
    result = Intake(_inbound(options), options.snapshot, dict(options.feed)).run(
        _get_spark_session(), options.as_of
    )
    return _summarize_results([RunResult(result.as_of, result.status)])


def _run_sync(options: argparse.Namespace) -> int:
    store = VersionedCountStore(
        _get_spark_session(), _inbound(options), options.store, options.site
    )
    return _write_or_show(
        store.sync(HistoryWindow(options.as_of, options.history_start)), options.output
    )


def _import(options: argparse.Namespace) -> int:
    table = ForecastArchive(_get_spark_session(), options.table)
    if options.folder:
        results = table.import_folder(options.folder).collect()
    else:
        results = table.import_published(
            ReportStore(_get_spark_session(), options.outbound, options.archive)
        ).collect()
    for result in results:
        print(result.action, result.report)
    return int(any(result.action == QUARANTINED for result in results))


def _run_leftovers(options: argparse.Namespace) -> int:
    for folder in options.folders:
        for path in StagingArea(_get_spark_session(), folder).leftovers():
            print(path)
    return 0


def _run_land(options: argparse.Namespace) -> int:
    files_df, lines_df = land_inbound(
        _get_spark_session(), InboundFolder(options.inbound)
    )
    files_df.write.parquet(f"{options.data}/inbound_files.parquet")
    lines_df.write.parquet(f"{options.data}/inbound_lines.parquet")
    return 0


def _run_query(options: argparse.Namespace) -> int:
    query = named_queries()[options.name]
    if options.as_of and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} does not depend on a day, so it takes no --as-of"
        )
    result_df = query(
        _get_spark_session(),
        options.data,
        **({"as_of": options.as_of} if options.as_of else {}),
    )
    return _write_or_show(result_df, options.output)


def _run_list(options: argparse.Namespace) -> int:
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def _get_spark_session() -> SparkSession:
    # Capturing the Python call site of every column expression takes longer than building the query plans.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName("arrivalcast").getOrCreate()


def _inbound(options: argparse.Namespace) -> InboundFolder:
    return InboundFolder(options.inbound, options.delimiter, options.extension)


def _build_daily_job(options: argparse.Namespace) -> DailyJob:
    return DailyJob(
        inbound=_inbound(options),
        outbound=options.outbound,
        snapshot=options.snapshot,
        archive=options.archive,
        sites=options.site,
        admit_types=dict(options.feed),
        history_start=options.history_start,
        horizon=options.horizon,
        policy=StaffingPolicy(options.rate, shift_starts=tuple(options.shift_starts)),
        smooth=options.smooth,
        incremental=True,
    )


def _summarize_results(results: Sequence[RunResult]) -> int:
    for result in results:
        print(result.as_of, result.status, *result.reports)
    return int(any(result.status != GATE_OPEN for result in results))


def _write_or_show(df: DataFrame, output: str | None) -> int:
    if output:
        df.write.parquet(output)
    else:
        df.show()
    return 0


def _parse_feed(text: str) -> tuple[str, str]:
    feed, separator, admit_type = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected FEED=TYPE, got {text!r}")
    return feed, admit_type


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    inbound = argparse.ArgumentParser(add_help=False)
    inbound.add_argument("--inbound", required=True, help="folder of extracts")
    inbound.add_argument("--delimiter", default=DELIMITER)
    inbound.add_argument("--extension", default=EXTENSION)

    raw = argparse.ArgumentParser(add_help=False, parents=[inbound])
    raw.add_argument("--snapshot", required=True, help="folder for the raw snapshot")
    raw.add_argument(
        "--feed",
        action="append",
        default=[],
        type=_parse_feed,
        metavar="FEED=TYPE",
        help="an admission type",
    )

    cleaning = argparse.ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--site",
        action="append",
        required=True,
        help="a hospital; repeat in order of priority",
    )
    cleaning.add_argument("--history-start", default=HISTORY_START, **date_kwargs)

    job = argparse.ArgumentParser(add_help=False, parents=[raw, cleaning])
    job.add_argument("--outbound", required=True, help="folder for the reports")
    job.add_argument(
        "--archive", help="folder for earlier days' reports, if not inside --outbound"
    )
    job.add_argument(
        "--horizon", type=int, default=HORIZON_DAYS, help="days to forecast"
    )
    job.add_argument(
        "--rate",
        type=float,
        default=DEFAULT_POLICY.rate,
        help="encounters per person and shift",
    )
    job.add_argument(
        "--shift-starts",
        type=int,
        nargs=3,
        default=DEFAULT_POLICY.shift_starts,
        metavar="HOUR",
    )
    job.add_argument("--smooth", choices=SMOOTHS, default="cubic")

    parser = argparse.ArgumentParser(
        prog="arrivalcast", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    daily = commands.add_parser(
        "daily", parents=[job], help="run the daily job for one day"
    )
    daily.add_argument("--as-of", required=True, **date_kwargs)
    daily.set_defaults(command=_run_daily)

    backfill = commands.add_parser(
        "backfill", parents=[job], help="catch up a range of days, oldest first"
    )
    backfill.add_argument("--first", required=True, **date_kwargs)
    backfill.add_argument("--last", required=True, **date_kwargs)
    backfill.set_defaults(command=_run_backfill)

    intake = commands.add_parser(
        "intake",
        parents=[raw],
        help="check one day's delivery and replace the raw snapshot",
    )
    intake.add_argument("--as-of", required=True, **date_kwargs)
    intake.set_defaults(command=_run_intake)

    sync = commands.add_parser(
        "sync",
        parents=[inbound, cleaning],
        help="bring stored hourly counts up to date",
    )
    sync.add_argument("--store", required=True, help="folder of the stored counts")
    sync.add_argument(
        "--as-of",
        required=True,
        help="counts are given up to the day before",
        **date_kwargs,
    )
    sync.add_argument(
        "--output",
        help="new folder for the counts as Parquet; otherwise a preview is shown",
    )
    sync.set_defaults(command=_run_sync)

    load = commands.add_parser(
        "import", help="load new model output reports into a table of past forecasts"
    )
    load.add_argument("--table", required=True, help="folder of the table")
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="folder in which the reports lie side by side"
    )
    source_group.add_argument(
        "--outbound", help="folder in which the daily job publishes"
    )
    load.add_argument(
        "--archive", help="folder of earlier days' reports, if not inside --outbound"
    )
    load.set_defaults(command=_import)

    leftovers = commands.add_parser(
        "leftovers", help="list the replaced and unfinished output that can be expired"
    )
    leftovers.add_argument(
        "folders",
        nargs="+",
        metavar="FOLDER",
        help="a folder of snapshots, reports or a table",
    )
    leftovers.set_defaults(command=_run_leftovers)

    land = commands.add_parser(
        "land", help="store a folder of extracts as tables, for the delivery queries"
    )
    land.add_argument(
        "--inbound", required=True, help="folder of pipe-delimited .dat extracts"
    )
    land.add_argument("--data", required=True, help="folder for the two new tables")
    land.set_defaults(command=_run_land)

    query = commands.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the tables")
    query.add_argument("--as-of", help="the day to take as today", **date_kwargs)
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise a preview is shown",
    )
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_run_list
    )
    return parser
