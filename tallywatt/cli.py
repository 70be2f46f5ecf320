"""Command-line interface. Run ``python -m tallywatt <command>``, or the same module with ``spark-submit``."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial
from importlib import import_module
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.functions.periods import HALF_HOURLY, Period
from tallywatt.functions.tariff_codes import DEFAULT_NIGHT_WINDOW, NightWindow
from tallywatt.jobs.archived import (
    archive_new_files,
    compute_archived_bills,
    repack_archive,
)
from tallywatt.jobs.corrections import rebill_history
from tallywatt.jobs.create_tables import CORE_TABLES, DEFAULT_SOURCES, create_tables
from tallywatt.jobs.gap_fill import import_fast_feed
from tallywatt.jobs.migration import dump_tables, load_dump, reconcile_bills
from tallywatt.jobs.refresh import refresh_daily_bills
from tallywatt.jobs.retirement import retire_overtaken
from tallywatt.jobs.supplier_import import (
    DEFAULT_OPTIONS,
    ImportOptions,
    import_price_data,
    import_supplier_feed,
)
from tallywatt.jobs.upgrade import upgrade_rate_table
from tallywatt.jobs.usage import price_history, retry_unpriced, stored_price_book
from tallywatt.jobs.views import publish_views, summarise_views
from tallywatt.operators.billing import GRAINS
from tallywatt.plans.pricing import supply_status
from tallywatt.plans.readings import usage_by_period
from tallywatt.session import build_session
from tallywatt.sources import fast_feed
from tallywatt.sources.archive import DeliveryArchive
from tallywatt.sources.exports import EXPORT_FORMATS, export
from tallywatt.sources.folder import FORMATS, DataDirectory
from tallywatt.sources.store import TableStore
from tallywatt.streaming import readings, responses, samples

type Arguments = argparse.Namespace
type Command = Callable[[SparkSession, Arguments], None]


def validate_time_zone(name: str) -> str:
    """Return ``name`` if it is a known time zone; otherwise raise ``ValueError``."""
    if name not in available_timezones():
        raise ValueError(name)
    return name


def night_window(text: str) -> NightWindow:
    """Parse a night window like ``00:30-07:30``; raise ``ValueError`` if it is malformed."""
    return NightWindow.parse(text)


def resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a ``tallywatt.plans`` query by name, like ``billing.billing_day``; raise ``ValueError`` if unknown."""
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"tallywatt.plans.{module_name}"), function_name)
    except (ImportError, AttributeError) as error:
        raise ValueError(name) from error


# The source table for each stream.
_STREAM_SOURCES = {
    "usage": "meter_readings",
    "daily-bills": "meter_readings",
    "settlement-differences": "meter_readings",
    "sums": "energy_samples",
    "reporting-spells": "energy_samples",
    "consumption-pages": "consumption_pages",
    "current-readings": fast_feed.SOURCE,
}

_OPTIONS = {
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--partition-days": {
        "type": int,
        "default": TableStore.partition_days,
        "help": "days in a partition of a new table",
    },
    "--input": {
        "required": True,
        "help": "folder of the input tables or landed responses",
    },
    "--load": {
        "dest": "input",
        "help": "folder of input tables to load; without it the tables start empty",
    },
    "--input-format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the input files",
    },
    "--relist": {
        "action": "store_true",
        "help": "look into sealed arrival folders too",
    },
    "--dump": {"required": True, "help": "folder of the five tables' dump files"},
    "--archive": {"required": True, "help": "folder of the bucketed deliveries"},
    "--into": {"required": True, "help": "folder of the new archive"},
    "--buckets": {
        "type": int,
        "help": "buckets of a new archive; by default as many as a shuffle has partitions",
    },
    "--grain": {
        "choices": list(GRAINS),
        "default": "day",
        "help": "length of the billing periods",
    },
    "--publish": {
        "action": "store_true",
        "help": "also bring the stored table of current readings up to date",
    },
    "--confirm": {"action": "store_true", "help": "replace tables that exist already"},
    "--page-limit": {"type": int, "help": "read only this many pages of each series"},
    "--promotions": {"action": "store_true", "help": "import the promotion lists too"},
    "--night": {
        "type": night_window,
        "default": DEFAULT_NIGHT_WINDOW,
        "help": "UTC hours of the night register",
    },
    "--offpeak-threshold": {
        "type": Decimal,
        "default": DEFAULT_OPTIONS.offpeak_threshold,
        "help": "pence per kWh up to which imported agreements count a rate as off-peak",
    },
    "--now": {
        "type": int,
        "help": "the current time in epoch seconds; by default the clock's",
    },
    "--zone": {
        "type": validate_time_zone,
        "default": BILLING_ZONE,
        "help": "time zone of the reports",
    },
    "--newest-first": {"action": "store_true", "help": "sort the views"},
    "--settled-only": {
        "action": "store_true",
        "help": "leave provisional readings out of the bill views",
    },
    "--period": {
        "type": Period,
        "default": HALF_HOURLY,
        "help": "what to sum samples over, such as PT15M or P1D",
    },
    "--during": {
        "type": int,
        "nargs": 2,
        "metavar": ("FROM", "TO"),
        "help": "bill only these epoch seconds",
    },
    "--sql": {"help": "a query over the views; by default each view is summarised"},
    "--out": {
        "help": "new folder for the whole result; by default its first rows are shown"
    },
    "--format": {
        "type": str.lower,
        "choices": EXPORT_FORMATS,
        "default": "csv",
        "help": "format of the output files",
    },
    "--every": {
        "help": "keep polling at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "query": {
        "type": resolve_query,
        "help": "module and function, such as billing.billing_day",
    },
    "table": {"choices": list(_STREAM_SOURCES), "help": "the table to keep current"},
}

_STORE_OPTIONS = ("--store", "--partition-days")
_INPUT_OPTIONS = ("--input", "--input-format")
_OUTPUT_OPTIONS = ("--out", "--format")
_IMPORT_OPTIONS = (
    *_STORE_OPTIONS,
    *_INPUT_OPTIONS,
    "--relist",
    "--page-limit",
    "--promotions",
    "--night",
    "--offpeak-threshold",
)


def _open_store(spark: SparkSession, args: Arguments) -> TableStore:
    return TableStore(spark, args.store, args.partition_days)


def _open_input(spark: SparkSession, args: Arguments) -> DataDirectory:
    return DataDirectory(
        spark, args.input, args.input_format, getattr(args, "relist", False)
    )


def _build_import_options(args: Arguments) -> ImportOptions:
    return ImportOptions(
        args.page_limit, args.promotions, args.night, args.offpeak_threshold
    )


def _resolve_now(args: Arguments) -> int:
    return int(time.time()) if args.now is None else args.now


def _show_or_export(df: DataFrame, args: Arguments) -> None:
    if args.out:
        export(df, args.out, args.format)
    else:
        df.show(100, truncate=False)


def _create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the five core tables, and load existing data into them."""
    sources = (
        {
            table: _open_input(spark, args).read(name)
            for table, name in DEFAULT_SOURCES.items()
        }
        if args.input
        else {}
    )
    create_tables(_open_store(spark, args), sources, args.confirm).show(truncate=False)


def _upgrade_schema(spark: SparkSession, args: Arguments) -> None:
    """Add the day and night registers to a legacy rate table."""
    print(
        "Upgraded the rate table."
        if upgrade_rate_table(_open_store(spark, args))
        else "The store is up to date."
    )


def _price_history(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the usage table with the delivered settled readings, priced using the stored tables."""
    price_history(
        _open_store(spark, args),
        _open_input(spark, args).read("meter_readings"),
        args.night,
        args.confirm,
    )


def _retry_unpriced(spark: SparkSession, args: Arguments) -> None:
    """Price the quarantined readings whose agreement or rate is now available."""
    retry_unpriced(_open_store(spark, args), args.night)


def _import_supplier(spark: SparkSession, args: Arguments) -> None:
    """Import the supplier's landed accounts, rates, promotions and readings."""
    import_supplier_feed(
        _open_store(spark, args), _open_input(spark, args), _build_import_options(args)
    )


def _import_fast_feed(spark: SparkSession, args: Arguments) -> None:
    """Fill the gap since the latest settled readings from the fast feed."""
    import_fast_feed(
        _open_store(spark, args),
        _open_input(spark, args),
        _resolve_now(args),
        args.night,
    )


def _retire_superseded(spark: SparkSession, args: Arguments) -> None:
    """Archive the provisional readings superseded by settled ones, and correct the daily bills."""
    _show_or_export(retire_overtaken(_open_store(spark, args)).where("retired"), args)


def _import_prices(spark: SparkSession, args: Arguments) -> None:
    """Import all landed accounts, rates and promotions, but no readings."""
    options = ImportOptions(
        promotions=args.promotions, offpeak_threshold=args.offpeak_threshold
    )
    import_price_data(
        _open_store(spark, args),
        _open_input(spark, args),
        options.price_sources,
        options,
    )


def _rebill(spark: SparkSession, args: Arguments) -> None:
    """Apply changed agreements, rates and promotions to the stored history, and list the adjustments."""
    _show_or_export(rebill_history(_open_store(spark, args), args.night), args)


def _dump_tables(spark: SparkSession, args: Arguments) -> None:
    """Write the five core tables as tab-separated dump files."""
    store = _open_store(spark, args)
    upgrade_rate_table(store)
    dump_tables(
        {rules.layout: store[rules.layout].read() for rules in CORE_TABLES}, args.dump
    )


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Load the five core tables from dump files, and reconcile the old monthly bills with the new ones."""
    load_dump(_open_store(spark, args), args.dump, args.confirm)
    _show_or_export(
        reconcile_bills(_open_store(spark, args), args.dump, args.zone), args
    )


def _archive_readings(spark: SparkSession, args: Arguments) -> None:
    """Append newly delivered readings to a bucketed archive."""
    archive_new_files(
        DeliveryArchive(spark, args.archive), _open_input(spark, args), args.buckets
    )


def _show_archive_skew(spark: SparkSession, args: Arguments) -> None:
    """Show the skew across an archive's buckets, and the largest account in each."""
    _show_or_export(DeliveryArchive(spark, args.archive).balance(), args)


def _rebucket_archive(spark: SparkSession, args: Arguments) -> None:
    """Copy an archive to a new one, rebucketed for the current account sizes."""
    repack_archive(
        DeliveryArchive(spark, args.archive),
        DeliveryArchive(spark, args.into),
        args.buckets,
    )


def _bill_archive(spark: SparkSession, args: Arguments) -> None:
    """Bill an archive's readings using a store's prices."""
    archive = DeliveryArchive(spark, args.archive)
    price_book = stored_price_book(_open_store(spark, args), args.night)
    _show_or_export(
        compute_archived_bills(archive, price_book, args.grain, args.zone, args.during),
        args,
    )


def _show_live_readings(spark: SparkSession, args: Arguments) -> None:
    """Show or export the live readings from the stream's state store, even while the stream is running."""
    if args.publish:
        responses.publish_current_readings(_open_store(spark, args))
    _show_or_export(responses.read_current_readings(_open_store(spark, args)), args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Import both feeds and publish the daily bills."""
    refresh_daily_bills(
        _open_store(spark, args),
        _open_input(spark, args),
        _resolve_now(args),
        _build_import_options(args),
        args.zone,
    )


def _publish_views(spark: SparkSession, args: Arguments) -> None:
    """Publish the report views, and query or summarise them."""
    view_names = publish_views(
        _open_store(spark, args), args.zone, args.newest_first, args.settled_only
    )
    _show_or_export(
        spark.sql(args.sql) if args.sql else summarise_views(spark, view_names), args
    )


def _show_current_readings(spark: SparkSession, args: Arguments) -> None:
    """Show or export every supply's live electricity reading."""
    _show_or_export(
        fast_feed.current_readings(
            _open_input(spark, args).read(fast_feed.SOURCE)
        ).drop("doc_id"),
        args,
    )


def _show_resources(spark: SparkSession, args: Arguments) -> None:
    """Show or export the fast feed resources available to each account."""
    _show_or_export(
        fast_feed.resource_catalog(_open_input(spark, args).read(fast_feed.SOURCE)),
        args,
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Show or export the result of a predefined query over Parquet input tables."""
    options = {
        "now": _resolve_now(args),
        "zone": args.zone,
        "period": args.period,
        "during": args.during,
    }
    query_kwargs = {
        name: options[name]
        for name in inspect.signature(args.query).parameters
        if name in options
    }
    _show_or_export(args.query(spark, args.input, **query_kwargs), args)


def _show_status(spark: SparkSession, args: Arguments) -> None:
    """Show or export each supply's tariff, period awaiting settlement and spend in the month."""
    _show_or_export(
        supply_status(spark, args.input, _resolve_now(args), args.zone), args
    )


def _resample(spark: SparkSession, args: Arguments) -> None:
    """Show or export the fine-grained samples, summed per period."""
    _show_or_export(usage_by_period(spark, args.input, args.period, args.zone), args)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a stored table as input files arrive."""
    store = _open_store(spark, args)
    load_price_book = partial(stored_price_book, store, args.night)
    start_stream = {
        "usage": partial(
            readings.maintain_usage,
            current_book=load_price_book,
            clock=partial(_resolve_now, args),
        ),
        "daily-bills": partial(
            readings.maintain_daily_bills, current_book=load_price_book, zone=args.zone
        ),
        "settlement-differences": readings.maintain_settlement_differences,
        "sums": partial(samples.maintain_sums, period=args.period),
        "reporting-spells": samples.maintain_reporting_spells,
        "consumption-pages": responses.maintain_landed_readings,
        "current-readings": responses.maintain_current_readings,
    }[args.table]
    start_stream(
        _open_input(spark, args).stream(_STREAM_SOURCES[args.table]),
        store,
        every=args.every,
    ).awaitTermination()


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "create-tables": (
        _create_tables,
        (*_STORE_OPTIONS, "--load", "--input-format", "--confirm"),
    ),
    "upgrade": (_upgrade_schema, _STORE_OPTIONS),
    "price-history": (
        _price_history,
        (*_STORE_OPTIONS, *_INPUT_OPTIONS, "--night", "--confirm"),
    ),
    "retry-unpriced": (_retry_unpriced, (*_STORE_OPTIONS, "--night")),
    "import-supplier": (_import_supplier, _IMPORT_OPTIONS),
    "import-fast-feed": (
        _import_fast_feed,
        (*_STORE_OPTIONS, *_INPUT_OPTIONS, "--night", "--now"),
    ),
    "retire-overtaken": (_retire_superseded, (*_STORE_OPTIONS, *_OUTPUT_OPTIONS)),
    "import-prices": (
        _import_prices,
        (*_STORE_OPTIONS, *_INPUT_OPTIONS, "--promotions", "--offpeak-threshold"),
    ),
    "rebill": (_rebill, (*_STORE_OPTIONS, "--night", *_OUTPUT_OPTIONS)),
    "dump": (_dump_tables, (*_STORE_OPTIONS, "--dump")),
    "migrate": (
        _migrate,
        (*_STORE_OPTIONS, "--dump", "--confirm", "--zone", *_OUTPUT_OPTIONS),
    ),
    "archive": (
        _archive_readings,
        ("--archive", *_INPUT_OPTIONS, "--relist", "--buckets"),
    ),
    "archive-balance": (_show_archive_skew, ("--archive", *_OUTPUT_OPTIONS)),
    "repack-archive": (_rebucket_archive, ("--archive", "--into", "--buckets")),
    "bill-archive": (
        _bill_archive,
        (
            "--archive",
            *_STORE_OPTIONS,
            "--grain",
            "--night",
            "--zone",
            "--during",
            *_OUTPUT_OPTIONS,
        ),
    ),
    "live": (_show_live_readings, (*_STORE_OPTIONS, "--publish", *_OUTPUT_OPTIONS)),
    "refresh": (_refresh, (*_IMPORT_OPTIONS, "--now", "--zone")),
    "views": (
        _publish_views,
        (
            *_STORE_OPTIONS,
            "--zone",
            "--newest-first",
            "--settled-only",
            "--sql",
            *_OUTPUT_OPTIONS,
        ),
    ),
    "current": (_show_current_readings, (*_INPUT_OPTIONS, *_OUTPUT_OPTIONS)),
    "resources": (_show_resources, (*_INPUT_OPTIONS, *_OUTPUT_OPTIONS)),
    "status": (_show_status, ("--input", "--now", "--zone", *_OUTPUT_OPTIONS)),
    "resample": (_resample, ("--input", "--period", "--zone", *_OUTPUT_OPTIONS)),
    "query": (
        _run_query,
        (
            "query",
            "--input",
            "--now",
            "--zone",
            "--period",
            "--during",
            *_OUTPUT_OPTIONS,
        ),
    ),
    "stream": (
        _run_stream,
        (
            "table",
            *_STORE_OPTIONS,
            *_INPUT_OPTIONS,
            "--night",
            "--now",
            "--zone",
            "--period",
            "--every",
        ),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Invalid options are rejected before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="tallywatt", description="Smart-meter billing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{error}\n")
