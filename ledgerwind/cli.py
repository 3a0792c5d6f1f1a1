"""Command line entry points, one per job, for a scheduler to call. A failed verification exits with status 1."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerwind.functions.times import utc_now
from ledgerwind.jobs import (
    backtest,
    detection,
    fetching,
    flows,
    loads,
    monitor,
    producers,
    publishing,
    refresh,
    validation,
    views,
)
from ledgerwind.jobs.outcome import VerificationFailed, require_all_passed
from ledgerwind.operators.anomalies import DEFAULT_SETTINGS
from ledgerwind.operators.directory import resolve_cik, build_ticker_directory
from ledgerwind.operators.forest import ForestSettings
from ledgerwind.operators.models import stg_company_financials
from ledgerwind.operators.profiles import FILING_DAY_ROW_BOUNDS, IMPORT_ROW_BOUNDS
from ledgerwind.plans.catalog import all_queries
from ledgerwind.plans.inputs import filing_inputs
from ledgerwind.plans.models import financials_as_known
from ledgerwind.schemas import FORECAST_HEADERS
from ledgerwind.session import build_session
from ledgerwind.sources.datasets import find_dataset, read_dataset, stream_dataset
from ledgerwind.sources.http import Client
from ledgerwind.sources.topics import NO_HEADERS, FileTopic, KafkaTopic, Topic
from ledgerwind.sources.warehouse import Warehouse
from ledgerwind.streaming import alerts, filings, forecasts, health, scoring

log = logging.getLogger(__name__)


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_OPTIONS = {
    "name": {
        "help": "the query to run",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "statement": {
        "help": "a Spark SQL query over views such as marts_fct_company_financials"
    },
    "--output": {
        "help": "a new folder to write the rows to as Parquet, instead of showing the first ones"
    },
    "--data": {"required": True, "help": "the folder of input datasets"},
    "--warehouse": {"required": True, "help": "the folder of the warehouse"},
    "--initial": {
        "help": "a folder of datasets that the raw tables start from; give the same one every time"
    },
    "--company-buckets": {
        "type": int,
        "help": "the number of partitions of a new warehouse's filing tables",
    },
    "--publish": {
        "action": "store_true",
        "help": "keep the models' names in the session's catalog up to date",
    },
    "--topic": {
        "required": True,
        "help": "the topic's folder, or its name if --kafka is given",
    },
    "--kafka": {"help": "Kafka's bootstrap servers"},
    "--partitions": {
        "type": int,
        "default": 1,
        "help": "the Kafka topic's number of partitions",
    },
    "--run-id": {
        "required": True,
        "help": "names this run; repeating it writes nothing twice",
    },
    "--user-agent": {
        "help": "fetch from the providers under this identity, instead of reading recorded responses"
    },
    "--contamination": {
        "type": float,
        "default": DEFAULT_SETTINGS.contamination,
        "help": "the share to flag",
    },
    "--n-estimators": {
        "type": int,
        "default": DEFAULT_SETTINGS.n_estimators,
        "help": "the number of trees",
    },
    "--model": {
        "required": True,
        "help": "the id of the detection run whose model is used",
    },
    "--start": {"type": _utc_time, "required": True, "help": "the first time to fill"},
    "--end": {"type": _utc_time, "required": True, "help": "the time to stop before"},
    "--ticker": {"required": True, "help": "the company to serve"},
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last filing day that counts",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "the days to replay",
    },
    "--filing-day-rows": {
        "type": int,
        "nargs": 2,
        "default": FILING_DAY_ROW_BOUNDS,
        "help": "the least and the most",
    },
    "--import-rows": {
        "type": int,
        "nargs": 2,
        "default": IMPORT_ROW_BOUNDS,
        "help": "the least and the most",
    },
    "--at": {"type": _utc_time, "help": "the time of the check; now by default"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--initial", "--company-buckets", "--publish")
_TOPIC_OPTIONS = ("--topic", "--kafka", "--partitions")
_PRODUCER_OPTIONS = (
    "--data",
    *_WAREHOUSE_OPTIONS,
    *_TOPIC_OPTIONS,
    "--run-id",
    "--user-agent",
)


class _Run:
    """Builds job inputs and dependencies from the parsed command line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark, self.options = spark, options

    def dataset(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.options.data, name)

    def stream(self, name: str) -> DataFrame:
        return stream_dataset(self.spark, self.options.data, name)

    def warehouse(self) -> Warehouse:
        table_names = ("raw_financials", "raw_weather") if self.options.initial else ()
        initial_datasets = {
            name: find_dataset(self.spark, self.options.initial, name)
            for name in table_names
        }
        warehouse = Warehouse(
            self.spark,
            self.options.warehouse,
            **initial_datasets,
            company_buckets=self.options.company_buckets,
        )
        if self.options.publish:
            publishing.publish_models(warehouse)
        return warehouse

    def topic(self, headers: StructType = NO_HEADERS) -> Topic:
        if self.options.kafka:
            return KafkaTopic(
                self.spark,
                self.options.kafka,
                self.options.topic,
                headers,
                self.options.partitions,
            )
        return FileTopic(self.spark, self.options.topic, headers)

    def output(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show()

    def filing_inputs(self) -> producers.FilingInputs:
        if not self.options.user_agent:
            return filing_inputs(self.spark, self.options.data)
        client = Client(self.options.user_agent)
        watchlist = self.dataset("watchlist")
        directory_pages = fetching.fetch_directory(
            self.warehouse(), client, self.options.run_id
        )
        companies = resolve_cik(watchlist, build_ticker_directory(directory_pages))
        responses = fetching.fetch_filings(
            self.warehouse(), client, companies, self.options.run_id
        )
        return producers.FilingInputs(
            watchlist, directory_pages, responses, self.dataset("concept_catalog")
        )

    def forecast_responses(self) -> DataFrame:
        if not self.options.user_agent:
            return self.dataset("forecast_responses")
        client = Client(self.options.user_agent)
        return fetching.fetch_forecasts(
            self.warehouse(), client, self.dataset("locations"), self.options.run_id
        )


_Command = Callable[[_Run], None]
_COMMANDS: dict[_Command, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[_Command], _Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def decorator(handler: _Command) -> _Command:
        _COMMANDS[handler] = options
        return handler

    return decorator


def _show_model_report(report: DataFrame) -> None:
    require_all_passed(
        report.withColumn("passed", col("failed_tests") == 0),
        "passed",
        "models failed their tests",
    ).show()


@_register_command("name", "--data", "--output")
def _query(ctx: _Run) -> None:
    """Run a predefined query over a directory of datasets."""
    ctx.output(all_queries()[ctx.options.name](ctx.spark, ctx.options.data))


@_register_command("statement", *_WAREHOUSE_OPTIONS, "--output")
def _sql(ctx: _Run) -> None:
    """Run SQL over the warehouse."""
    views.publish_views(ctx.warehouse())
    ctx.output(ctx.spark.sql(ctx.options.statement))


@_register_command(*_PRODUCER_OPTIONS)
def _filings(ctx: _Run) -> None:
    """Publish filings for the companies on the watchlist, then consume them."""
    _show_model_report(
        flows.run_filings_flow(
            ctx.warehouse(), ctx.topic(), ctx.filing_inputs(), ctx.options.run_id
        )
    )


@_register_command(*_PRODUCER_OPTIONS)
def _publish_filings(ctx: _Run) -> None:
    """Publish annual facts for the companies on the watchlist."""
    producers.publish_filings(
        ctx.warehouse(), ctx.topic(), ctx.filing_inputs(), ctx.options.run_id
    )


@_register_command("--data", *_WAREHOUSE_OPTIONS, *_TOPIC_OPTIONS)
def _consume_filings(ctx: _Run) -> None:
    """Load the day's filing snapshot, rebuild and test the models, and detect anomalies."""
    _show_model_report(
        filings.consume_filings(
            ctx.warehouse(), ctx.topic().stream(), ctx.dataset("watchlist")
        )
    )


@_register_command(*_PRODUCER_OPTIONS)
def _forecasts(ctx: _Run) -> None:
    """Publish the locations' forecasts, then consume them."""
    topic = ctx.topic(FORECAST_HEADERS)
    _show_model_report(
        flows.run_forecasts_flow(
            ctx.warehouse(), topic, ctx.forecast_responses(), ctx.options.run_id
        )
    )


@_register_command(*_PRODUCER_OPTIONS)
def _publish_forecasts(ctx: _Run) -> None:
    """Publish the locations' forecasts."""
    topic = ctx.topic(FORECAST_HEADERS)
    producers.publish_forecasts(
        ctx.warehouse(), topic, ctx.forecast_responses(), ctx.options.run_id
    )


@_register_command(*_WAREHOUSE_OPTIONS, *_TOPIC_OPTIONS)
def _consume_forecasts(ctx: _Run) -> None:
    """Append each location's first forecast of the day, then rebuild and test the models."""
    _show_model_report(
        forecasts.consume_forecasts(
            ctx.warehouse(), ctx.topic(FORECAST_HEADERS).stream()
        )
    )


@_register_command("--data", *_WAREHOUSE_OPTIONS, "--start", "--end")
def _backfill_weather(ctx: _Run) -> None:
    """Backfill missing hours in the raw weather table from recorded responses."""
    loads.backfill_weather(
        ctx.warehouse(),
        ctx.dataset("forecast_responses"),
        ctx.options.start,
        ctx.options.end,
    )


@_register_command("--data", *_WAREHOUSE_OPTIONS)
def _refresh_financials(ctx: _Run) -> None:
    """Rebuild and test the financial models, and detect anomalies if they pass."""
    _show_model_report(
        refresh.refresh_financials(
            ctx.warehouse(), ctx.dataset("watchlist"), force=True
        )
    )


@_register_command(*_WAREHOUSE_OPTIONS)
def _refresh_weather(ctx: _Run) -> None:
    """Rebuild and test the weather models."""
    _show_model_report(refresh.refresh_weather(ctx.warehouse(), force=True))


@_register_command("--data", *_WAREHOUSE_OPTIONS, "--output")
def _load_weather(ctx: _Run) -> None:
    """Append the weather_load dataset, then rebuild and test only the affected weeks."""
    ctx.output(
        refresh.refresh_weather_increment(ctx.warehouse(), ctx.dataset("weather_load"))
    )


@_register_command(*_WAREHOUSE_OPTIONS, "--ticker", "--output")
def _serve_ticker(ctx: _Run) -> None:
    """Show one company's annual revenue and net income from the stored mart."""
    ctx.output(views.serve_ticker(ctx.warehouse(), ctx.options.ticker))


@_register_command("--data", "--day", "--output")
def _as_known(ctx: _Run) -> None:
    """Show point-in-time annual facts and growth as of a given date."""
    ctx.output(financials_as_known(ctx.spark, ctx.options.data, ctx.options.day))


@_register_command(
    *_WAREHOUSE_OPTIONS, "--days", "--contamination", "--n-estimators", "--output"
)
def _backtest(ctx: _Run) -> None:
    """Backtest anomaly detection on the filings available as of each date."""
    warehouse = ctx.warehouse()
    settings = ForestSettings(ctx.options.contamination, ctx.options.n_estimators)
    staged_df = stg_company_financials(warehouse.raw_financials.read().drop("run_id"))
    ctx.output(backtest.run_backtest(warehouse, staged_df, ctx.options.days, settings))


@_register_command(*_WAREHOUSE_OPTIONS, "--contamination", "--n-estimators")
def _detect_anomalies(ctx: _Run) -> None:
    """Detect growth anomalies in the annual mart and print a JSON summary."""
    warehouse = ctx.warehouse()
    settings = ForestSettings(ctx.options.contamination, ctx.options.n_estimators)
    print(
        json.dumps(
            detection.detect_anomalies(
                warehouse, warehouse.annual_facts.read(), settings
            )._asdict()
        )
    )


@_register_command(*_WAREHOUSE_OPTIONS)
def _audit_anomalies(ctx: _Run) -> None:
    """Verify the stored anomaly results against the run log."""
    detection.audit_results(ctx.warehouse()).show(truncate=False)


@_register_command(*_WAREHOUSE_OPTIONS, *_TOPIC_OPTIONS, "--model")
def _score_growth(ctx: _Run) -> None:
    """Score the snapshots on the filings topic with a saved model."""
    scoring.stream_score_growth(
        ctx.warehouse(), ctx.topic().stream(), ctx.options.model
    )


@_register_command(*_WAREHOUSE_OPTIONS)
def _validate(ctx: _Run) -> None:
    """Verify that the raw tables exist and have the expected columns."""
    warehouse = ctx.warehouse()
    raw_dfs = (
        table.read() if table.exists() else None
        for table in (warehouse.raw_financials, warehouse.raw_weather)
    )
    validation.validate_raw_tables(warehouse, *raw_dfs).show(truncate=False)


@_register_command("--data", *_WAREHOUSE_OPTIONS, "--filing-day-rows", "--import-rows")
def _check_row_counts(ctx: _Run) -> None:
    """Verify that the row count of every filing day and every import is within bounds."""
    warehouse = ctx.warehouse()
    bounds = (ctx.options.filing_day_rows, ctx.options.import_rows)
    raw_financials = warehouse.raw_financials.read()
    raw_weather = warehouse.raw_weather.read()
    watchlist = ctx.dataset("watchlist")
    locations = ctx.dataset("locations")
    validation.validate_row_counts(
        raw_financials, watchlist, raw_weather, locations, *bounds
    ).show()


@_register_command(*_WAREHOUSE_OPTIONS, "--at")
def _check_freshness(ctx: _Run) -> None:
    """Check both marts for freshness and raise alerts, subject to a cooldown."""
    monitor.check_freshness(ctx.warehouse(), ctx.options.at or utc_now()).show(
        truncate=False
    )


@_register_command("--data", *_WAREHOUSE_OPTIONS)
def _watch_tasks(ctx: _Run) -> None:
    """Generate alerts and hourly counts from new task events."""
    alerts.stream_task_alerts(ctx.warehouse(), ctx.stream("task_events"))
    health.stream_task_health(ctx.warehouse(), ctx.stream("task_events"))


@_register_command("--data", *_WAREHOUSE_OPTIONS)
def _watch_probes(ctx: _Run) -> None:
    """Generate staleness alerts from new freshness probes."""
    alerts.stream_staleness_alerts(ctx.warehouse(), ctx.stream("table_probes"))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="ledgerwind", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.strip("_").replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerwind").setLevel(logging.INFO)
    try:
        options.function(_Run(spark or build_session(), options))
    except VerificationFailed as exc:
        exc.report.show(truncate=False)
        log.error("%s", exc)
        return 1
    return 0
