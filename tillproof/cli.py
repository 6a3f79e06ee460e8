"""The command line: validate days, build the fact, read the logs, run streams and queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators import dashboard
from tillproof.plans import publishing, recovery
from tillproof.plans.baseline import StoredBaseline, StoredBaselineSource
from tillproof.plans.inputs import (
    WarehouseBackedSource,
    resolve_item_copies,
    load_inputs,
)
from tillproof.plans.restatement import restate
from tillproof.plans.sales_fact import build_sales_fact, get_fact_table
from tillproof.plans.validation import ValidationResult, Validation
from tillproof.queries.catalog import Query, all_queries
from tillproof.scope import Scope, parse_day
from tillproof.session import create_session
from tillproof.sources.database import JdbcSource
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.tables import ParquetFolder, Source
from tillproof.streaming.dashboard import DashboardRefresh
from tillproof.streaming.job import read_input_stream
from tillproof.streaming.landing import LineLanding
from tillproof.streaming.order_match import OrderMatch
from tillproof.streaming.store_activity import HourlyVolume, StoreOutages
from tillproof.streaming.verdicts import DayVerdicts

# Exit code for a validation that completed but found a mismatch or a day that failed its checks.
NOT_ALL_MATCH = 3

# Parameters that define a query's scope.
_SCOPE = ("brand", "first_day", "last_day")

_STREAMS = {
    "land-lines": LineLanding,
    "day-verdicts": DayVerdicts,
    "hourly-volume": HourlyVolume,
    "order-match": OrderMatch,
    "store-outages": StoreOutages,
    "dashboard-refresh": DashboardRefresh,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "last_day", None) and not args.first_day:
        parser.error("--to needs --day")
    if args.command == "stream" and _STREAMS[args.job] is DayVerdicts and not args.data:
        parser.error("day-verdicts needs --data to find the warehouse")
    if (
        args.command == "stream"
        and _STREAMS[args.job] is not DashboardRefresh
        and args.logs
    ):
        parser.error(f"{args.job} reads from --inbox")
    if args.command == "list":
        for name, query in all_queries().items():
            print(
                f"{name:<28}{query.__doc__}",
                *(f"[{option}]" for option in _get_query_parameters(query)),
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    return args.run(create_session(args.master), args) or 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    validation = _prepare_validation(spark, args)
    logs = RunLogs(spark, args.logs)
    if args.resume:
        outcome = recovery.resume(validation, logs)
    else:
        outcome = validation.run()
        write_outcome = outcome.replace_in if args.replace else outcome.append_to
        write_outcome(logs)
    return _report_outcome(outcome, args)


def _recheck(spark: SparkSession, args: argparse.Namespace) -> int:
    sources = ParquetFolder(spark, args.previous), _build_source(spark, args)
    snapshots = (
        source.read("warehouse_fact", _build_scope(args)) for source in sources
    )
    logs = _open_existing_logs(spark, args)
    return _report_outcome(
        recovery.recheck_changed_days(
            _prepare_validation(spark, args), logs, *snapshots
        ),
        args,
    )


def _report_outcome(outcome: ValidationResult, args: argparse.Namespace) -> int:
    _save_or_show(outcome.report().orderBy(*BRAND_DAY_KEY), args)
    return 0 if outcome.all_pass() else NOT_ALL_MATCH


def _revalidate_late(spark: SparkSession, args: argparse.Namespace) -> None:
    changed_df = recovery.revalidate_late_days(
        _prepare_validation(spark, args), RunLogs(spark, args.logs)
    )
    _save_or_show(changed_df.orderBy(*BRAND_DAY_KEY), args)


def _build_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    build_sales_fact(
        _build_source(spark, args), get_fact_table(spark, args.fact), _build_scope(args)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    release = publishing.Release(spark, args.release)
    checks_df = publishing.publish(
        _build_source(spark, args), release, _build_scope(args)
    )
    _save_or_show(checks_df.orderBy(*BRAND_DAY_KEY), args)
    return (
        0
        if checks_df.filter(checks_df.outcome != publishing.PUBLISHED).isEmpty()
        else NOT_ALL_MATCH
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = resolve_item_copies(
        load_inputs(_build_source(spark, args), _build_scope(args))
    )
    old_rates_df = ParquetFolder(spark, args.previous).read("currency_rates")
    impact_df = restate(
        get_fact_table(spark, args.fact), inputs, old_rates_df, _build_scope(args)
    )
    _save_or_show(impact_df.orderBy(*BRAND_DAY_KEY), args)


def _pull_baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    StoredBaseline(spark, args.baseline).pull(
        _build_source(spark, args), args.until, _build_scope(args)
    )


def _show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    logs = _open_existing_logs(spark, args)
    if args.page == "summary":
        page_df = dashboard.build_summary_page(logs.summaries.read())
    elif args.page == "days":
        page_df = dashboard.day_list(logs.items.read()).orderBy("brand", "day_no")
    else:
        page_df = dashboard.build_detail_page(logs.items.read(), args.day)
    _save_or_show(page_df, args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class = _STREAMS[args.job]
    if job_class is DayVerdicts:
        job = DayVerdicts(
            spark, args.state, _build_source(spark, args).read("warehouse_fact")
        )
    else:
        job = job_class(spark, args.state)
    if args.logs:
        streams = [_open_existing_logs(spark, args).items.follow()]
    else:
        streams = [
            read_input_stream(spark, name, f"{args.inbox}/{name}")
            for name in job.inputs
        ]
    job.start(*streams, interval=args.interval).awaitTermination()
    _save_or_show(job.result(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    param_types = _get_query_parameters(query)
    raw_params = dict(assignment.partition("=")[::2] for assignment in args.param)
    if unknown := raw_params.keys() - param_types.keys():
        raise SystemExit(
            f"{args.name} takes {sorted(param_types)}, not {sorted(unknown)}"
        )
    query_kwargs = {name: param_types[name](text) for name, text in raw_params.items()}
    if "scope" in signature(query).parameters:
        try:
            query_kwargs["scope"] = Scope.of(
                *(query_kwargs.pop(name, None) for name in _SCOPE)
            )
        except ValueError as error:
            raise SystemExit(str(error)) from None
    _save_or_show(query(spark, args.data, **query_kwargs), args)


def _get_query_parameters(query: Query) -> dict[str, type]:
    """Return the names and types of optional query parameters that can be parsed from strings."""
    supported_types = {str: str, str | None: str, int: int, float: float}
    parameters = signature(query).parameters
    return dict.fromkeys(_SCOPE if "scope" in parameters else (), str) | {
        name: supported_types[parameter.annotation]
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in supported_types
    }


def _open_existing_logs(spark: SparkSession, args: argparse.Namespace) -> RunLogs:
    logs = RunLogs(spark, args.logs)
    if not logs.exist():
        raise SystemExit(f"there are no logs in {args.logs}")
    return logs


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    parquet_source = ParquetFolder(spark, args.data)
    if args.warehouse is None:
        return parquet_source
    return WarehouseBackedSource(
        parquet_source, JdbcSource(spark, **json.loads(args.warehouse.read_text()))
    )


def _build_scope(args: argparse.Namespace) -> Scope:
    return Scope.of(args.brand, args.first_day, args.last_day)


def _prepare_validation(spark: SparkSession, args: argparse.Namespace) -> Validation:
    create_validation = (
        Validation.of_quantities if args.quantities_only else Validation.of_fact
    )
    source = _build_source(spark, args)
    if args.baseline:
        baseline = StoredBaseline(spark, args.baseline)
        if not baseline.table.exists():
            raise SystemExit(f"there are no totals in {args.baseline}")
        source = StoredBaselineSource(source, baseline)
    return create_validation(source, _build_scope(args))


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=False)


def _validate_day(text: str) -> str:
    try:
        parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillproof", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    validate_parser = subparsers.add_parser(
        "validate", help="compare days with the warehouse and log them"
    )
    _add_validation_args(validate_parser)
    rerun_group = validate_parser.add_mutually_exclusive_group()
    rerun_group.add_argument(
        "--replace", action="store_true", help="replace the days' logged runs"
    )
    rerun_group.add_argument(
        "--resume", action="store_true", help="skip days that have a summary"
    )
    validate_parser.set_defaults(run=_validate)

    revalidate_parser = subparsers.add_parser(
        "revalidate-late", help="redo the days that received late lines"
    )
    _add_validation_args(revalidate_parser)
    revalidate_parser.set_defaults(run=_revalidate_late)

    recheck_parser = subparsers.add_parser(
        "recheck", help="redo the days that changed in the warehouse"
    )
    _add_validation_args(recheck_parser)
    recheck_parser.add_argument(
        "--previous", required=True, help="folder with the old warehouse_fact"
    )
    recheck_parser.set_defaults(run=_recheck)

    baseline_parser = subparsers.add_parser(
        "pull-baseline", help="store the totals of new warehouse loads"
    )
    _add_source_args(baseline_parser)
    _add_scope_args(baseline_parser)
    baseline_parser.add_argument(
        "--baseline", required=True, help="folder of the stored totals"
    )
    baseline_parser.add_argument(
        "--until", required=True, type=datetime.fromisoformat, help="load time"
    )
    baseline_parser.set_defaults(run=_pull_baseline)

    fact_parser = subparsers.add_parser(
        "build-fact", help="build and store the sales fact"
    )
    _add_source_args(fact_parser)
    _add_scope_args(fact_parser)
    fact_parser.add_argument("--fact", required=True, help="folder of the stored fact")
    fact_parser.set_defaults(run=_build_fact)

    publish_parser = subparsers.add_parser(
        "publish", help="build the fact and release the days that pass"
    )
    _add_source_args(publish_parser)
    _add_scope_args(publish_parser)
    publish_parser.add_argument(
        "--release", required=True, help="folder of the fact and the held days"
    )
    _add_output_args(publish_parser)
    publish_parser.set_defaults(run=_publish)

    restate_parser = subparsers.add_parser(
        "restate", help="rebuild the days whose exchange rates changed"
    )
    _add_source_args(restate_parser)
    _add_scope_args(restate_parser)
    restate_parser.add_argument(
        "--fact", required=True, help="folder of the stored fact"
    )
    restate_parser.add_argument(
        "--previous", required=True, help="folder with the old currency_rates"
    )
    _add_output_args(restate_parser)
    restate_parser.set_defaults(run=_restate)

    dashboard_parser = subparsers.add_parser(
        "dashboard", help="show a page of the dashboard"
    )
    dashboard_parser.add_argument("page", choices=("summary", "days", "detail"))
    dashboard_parser.add_argument(
        "--logs", required=True, help="folder of the two logs"
    )
    dashboard_parser.add_argument(
        "--day", type=_validate_day, help="day of the detail page (default: the newest)"
    )
    _add_output_args(dashboard_parser)
    dashboard_parser.set_defaults(run=_show_dashboard)

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.add_argument("job", choices=_STREAMS)
    input_group = stream_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--inbox", help="folder with a subfolder per input table")
    input_group.add_argument(
        "--logs", help="folder of the two logs, for dashboard-refresh"
    )
    stream_parser.add_argument(
        "--state", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute' (default: catch up and stop)"
    )
    _add_source_args(stream_parser, required=False)
    _add_output_args(stream_parser)
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="run one of the queries that 'list' names"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--param", nargs="+", default=[], metavar="NAME=VALUE", help="see 'list'"
    )
    _add_output_args(query_parser)
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="name all queries")
    return parser


def _add_validation_args(parser: argparse.ArgumentParser) -> None:
    _add_source_args(parser)
    _add_scope_args(parser)
    parser.add_argument("--logs", required=True, help="folder of the two logs")
    parser.add_argument(
        "--quantities-only", action="store_true", help="skip the lookup stages"
    )
    parser.add_argument(
        "--baseline", help="use the totals that pull-baseline keeps in this folder"
    )
    _add_output_args(parser)


def _add_source_args(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--data", required=required, help="folder of the input tables")
    parser.add_argument(
        "--warehouse", type=Path, help="JSON file with the warehouse's connection"
    )


def _add_scope_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--day",
        dest="first_day",
        type=_validate_day,
        help="yyyyMMdd (default: all days)",
    )
    parser.add_argument(
        "--to", dest="last_day", type=_validate_day, help="last day of a range"
    )
    parser.add_argument("--brand", help="default: all brands")


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=200, help="how many rows to print")
    parser.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )
