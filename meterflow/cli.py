"""Load, validate and query a warehouse of half-hourly generation data."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from meterflow.audits.files import detect_schema_drift
from meterflow.dates import DateWindow
from meterflow.jobs import corrections, ingest, loads, maintenance, refresh
from meterflow.jobs.resume import resumable_backfill
from meterflow.jobs.runs import RunFailed, RunReport
from meterflow.models import forecast, fuels, shapes
from meterflow.quality.checks import CHECK_KINDS, CheckPolicy
from meterflow.reports.stored import REPORTS, run_stored_report, stored_unit_days
from meterflow.runtime import create_local_df
from meterflow.schema import CORRECTIONS, TEXT, struct
from meterflow.session import get_cluster_session
from meterflow.sources.feeds import read_feed
from meterflow.sources.inputs import INPUT_SCHEMAS, read_catalogue
from meterflow.sources.landing import LandingFolder
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming import facts, raw, state
from meterflow.streaming.control import await_streams

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
# A command returns its exit status, or None for success.
Command = Callable[[Warehouse, Arguments], int | None]

FAILED = 1

# Streams with a Parquet file source: name -> (input schema name, functions that start the queries).
_FEED_STREAMS = {
    "staging": ("generation_raw", (raw.start_staging, raw.start_undated_quarantine)),
    "plants": ("generation_raw", (facts.start_plant_dimension,)),
    "renewable": ("generation_raw", (facts.start_renewable_ratio,)),
    "facts": ("reading_corrections", (facts.start_fact_upsert,)),
    "marts": ("reading_corrections", (facts.start_corrections_to_marts,)),
    "quality": ("reading_corrections", (state.start_quality_monitor,)),
}
# Models evaluated with a time-based train/test split.
_MODEL_EVALUATORS = {"fuel": fuels.infer_fuels, "day_ahead": forecast.backtest}


def _land(warehouse: Warehouse, args: Arguments) -> None:
    """Write a source catalogue's new monthly files to the landing folder."""
    outcomes = _get_landing_folder(warehouse, args).land(
        *read_catalogue(warehouse.spark, args.data_dir)
    )
    outcomes.groupBy("outcome").count().show()


def _layout(warehouse: Warehouse, args: Arguments) -> None:
    """Report schema drift in landed files that a load would miss: dropped, added or swapped columns."""
    landing = _get_landing_folder(warehouse, args)
    file_names_df = create_local_df(
        warehouse.spark, zip(landing.file_names()), struct(file_name=TEXT)
    )
    _write_or_show(detect_schema_drift(file_names_df, landing.read_lines()), args)


def _ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest landed files into the raw table without updating downstream tables."""
    ingest_fn = ingest.rebuild_raw if args.rebuild else ingest.ingest_new_files
    ingest_fn(warehouse, _get_landing_folder(warehouse, args), args.strict)


def _backfill(warehouse: Warehouse, args: Arguments) -> int | None:
    """Ingest newly landed files and backfill every layer for a date range."""
    paths = _get_landing_folder(warehouse, args).path, warehouse.root
    report = refresh.backfill(
        warehouse.spark, args.start, args.end, *paths, _build_run_options(args)
    )
    return _report_run_status(report)


def _refresh(warehouse: Warehouse, args: Arguments) -> int | None:
    """Refresh the calendar month before the run date. Use this command for scheduled runs."""
    paths = _get_landing_folder(warehouse, args).path, warehouse.root
    report = refresh.refresh_last_month(
        warehouse.spark, args.run_date, *paths, _build_run_options(args)
    )
    return _report_run_status(report)


def _resume(warehouse: Warehouse, args: Arguments) -> int | None:
    """Run a long backfill year by year, skipping work completed by a previous attempt."""
    ingest.ingest_new_files(
        warehouse, _get_landing_folder(warehouse, args), args.strict
    )
    raw_df = warehouse.raw.read()
    window = DateWindow(args.start, args.end)
    return _report_run_status(
        resumable_backfill(
            warehouse, raw_df, window, args.stop_before, _build_run_options(args)
        )
    )


def _reload(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the raw rows of republished files. Backfill their months to update downstream tables."""
    republished = LandingFolder(warehouse.spark, args.folder)
    ingest.reload_files(warehouse, republished, republished.file_names())


def _correct(warehouse: Warehouse, args: Arguments) -> None:
    """Reprocess the months affected by a landed correction file."""
    ingest.ingest_new_files(warehouse, _get_landing_folder(warehouse, args))
    changes = corrections.apply_correction_file(warehouse, args.file_name, args.load_id)
    print(f"{changes.count()} fact(s) inserted or raised")


def _merge(warehouse: Warehouse, args: Arguments) -> None:
    """Upsert late-arriving Parquet readings into the fact table and refresh affected mart months."""
    readings = warehouse.spark.read.schema(CORRECTIONS).parquet(args.readings)
    changes = corrections.merge_corrections(warehouse, readings, args.load_id)
    corrections.update_corrected_marts(warehouse, args.load_id)
    print(f"{changes.count()} fact(s) inserted or raised")


def _check(warehouse: Warehouse, args: Arguments) -> int | None:
    """Run data quality checks on the stored tables and exit non-zero if any check fails."""
    tables = warehouse.staging, warehouse.facts, warehouse.plants
    loads.check_tables(warehouse, *tables, policy=_build_policy(args))
    results = warehouse.check_results.read()
    results.orderBy("passed", "asset", "column_name").show(
        results.count(), truncate=False
    )
    return None if results.filter("NOT passed").isEmpty() else FAILED


def _compact(warehouse: Warehouse, _: Arguments) -> None:
    """Copy staging into monthly partitions and verify the control totals."""
    maintenance.compact_staging(warehouse)


def _export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the fact table as monthly CSV in the source's wide format."""
    maintenance.export_facts(warehouse.facts.read(), args.folder)


def _report(warehouse: Warehouse, args: Arguments) -> None:
    """Run a dashboard, audit or analysis report on the stored tables."""
    _write_or_show(run_stored_report(warehouse, args.name), args)


def _train(warehouse: Warehouse, args: Arguments) -> None:
    """Train a model on the fact table, save it as a new version and output its predictions."""
    if args.name in _MODEL_EVALUATORS and not args.hold_out_from:
        raise SystemExit(f"the {args.name} model needs --hold-out-from")
    unit_days = stored_unit_days(warehouse)
    with warehouse.new_model(args.name) as model_path:
        if args.name in _MODEL_EVALUATORS:
            predictions = _MODEL_EVALUATORS[args.name](
                unit_days, args.hold_out_from, model_path
            )
        else:
            predictions = shapes.cluster_days(unit_days, model_path)
    _write_or_show(predictions, args)


def _predict(warehouse: Warehouse, args: Arguments) -> None:
    """Generate and store each unit's half-hourly forecast for a date with a saved day_ahead model."""
    model_path = args.model or warehouse.model_path("day_ahead")
    forecasts = forecast.predict_day(stored_unit_days(warehouse), model_path, args.day)
    warehouse.forecasts.write_partition(str(args.day), forecasts)
    _write_or_show(warehouse.forecasts.read_partitions([str(args.day)]), args)


def _register(warehouse: Warehouse, args: Arguments) -> None:
    """Register existing tables in the Spark catalog as LAYER.TABLE. Loads keep them up to date."""
    print(*warehouse.register_tables(args.prefix), sep="\n")


def _sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run a Spark SQL statement with every table registered as a view of the same name."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Stream new files from a folder to keep a table up to date."""
    spark = warehouse.spark
    if args.name == "ingest":
        await_streams(
            raw.start_ingest(warehouse, LandingFolder(spark, args.folder), args.every)
        )
    else:
        schema_name, start_fns = _FEED_STREAMS[args.name]
        feed = read_feed(
            spark, args.folder, INPUT_SCHEMAS[schema_name], args.files_per_batch
        )
        await_streams(
            *(start_fn(warehouse, feed, args.every) for start_fn in start_fns)
        )


def _get_landing_folder(warehouse: Warehouse, args: Arguments) -> LandingFolder:
    return LandingFolder(warehouse.spark, args.landing or f"{warehouse.root}/landing")


def _build_policy(args: Arguments) -> CheckPolicy:
    return CheckPolicy(frozenset(args.disable))


def _build_run_options(args: Arguments) -> refresh.RunOptions:
    return refresh.RunOptions(
        strict=args.strict,
        blocking=args.blocking,
        clear_window=args.clear_window,
        incremental=args.incremental,
        policy=_build_policy(args),
        only=frozenset(args.only),
    )


def _report_run_status(report: RunReport) -> int | None:
    """Print each table's outcome. Any failed check fails the command, even a non-blocking one."""
    for outcome in report.outcomes:
        row_count_text = (
            "" if outcome.row_count is None else f"{outcome.row_count:,} rows"
        )
        print(f"{outcome.asset:<26}{outcome.status:<9}{row_count_text}")
    return FAILED if report.failures() else None


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    window_opts, policy_opts, run_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    window_opts.add_argument(
        "start", type=date.fromisoformat, help="first date, yyyy-MM-dd"
    )
    window_opts.add_argument("end", type=date.fromisoformat, help="last date, included")
    policy_opts.add_argument(
        "--disable",
        action="append",
        default=[],
        choices=CHECK_KINDS,
        help="skip these checks",
    )
    run_opts.add_argument("--strict", action="store_true", help="fail on a bad number")
    run_opts.add_argument(
        "--blocking", action="store_true", help="stop after a failed check"
    )
    run_opts.add_argument(
        "--clear-window", action="store_true", help="drop dates that get no rows"
    )
    run_opts.add_argument(
        "--incremental", action="store_true", help="read only the window's months"
    )
    run_opts.add_argument(
        "--only", action="append", default=[], metavar="TABLE", help="skip the rest"
    )
    output_opts.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument(
        "--landing", help="folder of the CSV files (default: WAREHOUSE/landing)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command("land", _land)
    add_arg("data_dir", help="folder with source_files.parquet and file_lines.parquet")
    add_command("layout", _layout, output_opts)
    add_arg = add_command("ingest", _ingest)
    add_arg("--strict", action="store_true", help="fail on a bad number")
    add_arg(
        "--rebuild",
        action="store_true",
        help="start again from the files that are there now",
    )
    add_command("backfill", _backfill, window_opts, run_opts, policy_opts)
    add_arg = add_command("refresh", _refresh, run_opts, policy_opts)
    add_arg("--run-date", type=date.fromisoformat, default=datetime.now(UTC).date())
    add_arg = add_command("resume", _resume, window_opts, run_opts, policy_opts)
    add_arg(
        "--stop-before",
        type=date.fromisoformat,
        help="leave this and later dates for later",
    )
    add_arg = add_command("reload", _reload)
    add_arg("folder", help="folder with the new versions, under their old names")
    add_arg = add_command("correct", _correct)
    add_arg("file_name", help="name of the correction file in the landing folder")
    add_arg("load_id", help="label of its changes; repeat it to retry")
    add_arg = add_command("merge", _merge)
    add_arg("readings", help="Parquet table of unchecked readings")
    add_arg("load_id", help="label of this delivery; repeat it to retry")
    add_command("check", _check, policy_opts)
    add_command("compact", _compact)
    add_arg = add_command("export", _export)
    add_arg("folder", help="where the monthly CSV folders go")
    add_arg = add_command("report", _report, output_opts)
    add_arg("name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS))
    add_arg = add_command("train", _train, output_opts)
    add_arg("name", choices=["day_shapes", *_MODEL_EVALUATORS])
    add_arg(
        "--hold-out-from",
        type=date.fromisoformat,
        help="first date to test on, not learn",
    )
    add_arg = add_command("predict", _predict, output_opts)
    add_arg(
        "day",
        type=date.fromisoformat,
        help="date to forecast; the day before must be loaded",
    )
    add_arg("--model", help="folder of the saved model (default: the newest version)")
    add_arg = add_command("register", _register)
    add_arg("--prefix", default="", help="put this before each layer's database name")
    add_arg = add_command("sql", _sql, output_opts)
    add_arg("statement")
    add_arg = add_command("stream", _stream)
    add_arg("name", choices=["ingest", *_FEED_STREAMS])
    add_arg("folder", help="CSV files for ingest, otherwise Parquet files")
    add_arg(
        "--every",
        help='keep running, such as "5 minutes" (default: stop when caught up)',
    )
    add_arg(
        "--files-per-batch",
        type=int,
        help="take at most this many Parquet files at a time",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return args.command(Warehouse(get_cluster_session(), args.warehouse), args) or 0
    except RunFailed as failure:
        _report_run_status(failure.report)
        log.error("the run failed: %s", failure, exc_info=failure.__cause__)
    except (
        FileNotFoundError,
        ingest.BadNumberError,
        maintenance.CompactionError,
    ) as error:
        log.error("%s", error)
    return FAILED
