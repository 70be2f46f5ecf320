"""End-to-end tests of the batch jobs on JSON files. The API responses are synthetic."""

import json
from decimal import Decimal

import pytest

from tallywatt.cli import main
from tallywatt.functions.clock import DAY, HOUR
from tallywatt.jobs.create_tables import create_tables
from tallywatt.jobs.views import publish_views
from tallywatt.plans.pricing import supply_status
from tallywatt.schemas import OPEN_END_EPOCH
from tallywatt.sources import store as layouts
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.store import (
    DAILY_BILLS,
    PRICE,
    REDUCED_RATES,
    TARIFF,
    UNPRICED_READINGS,
    USAGE,
    TableStore,
)
from tests.support import (
    DUAL_TARIFF,
    FLAT_TARIFF,
    make_agreement,
    at,
    document,
    make_df,
    epoch_to_iso,
    epoch_to_datetime,
    rate,
    reading,
    sample,
    collect_sorted,
    write_json,
    write_tables,
)

NOON = at("2025-01-09 12:00")
NOW = NOON + 3 * HOUR
SUPPLY = {"account_id": 1, "fuel": "electricity", "meter_point": "007"}
REFRESH_OUTPUT_TABLES = (
    *(TARIFF, PRICE, REDUCED_RATES, USAGE, DAILY_BILLS),
    *(UNPRICED_READINGS, layouts.UNREADABLE_DOCUMENTS, layouts.REJECTED_ENTRIES),
)


def make_rate_page(doc_id, rate_type, pence, start):
    entry = {
        "valid_from": epoch_to_iso(start),
        "value_exc_vat": pence,
        "value_inc_vat": pence,
    }
    return document(
        doc_id, {"results": [entry]}, tariff=DUAL_TARIFF, rate_type=rate_type, page=1
    )


def make_consumption_page(doc_id, page, *intervals, kwh=1):
    results = [
        {
            "interval_start": epoch_to_iso(start),
            "interval_end": epoch_to_iso(end),
            "consumption": kwh,
        }
        for start, end in intervals
    ]
    return document(doc_id, {"results": results}, meter="M1", page=page, **SUPPLY)


def write_landing_data(landing_dir):
    """Write readings settled to 13:00 and provisional to 15:30, a noon promotion, and a prior-day reading with no rate."""
    meter_point = {
        "agreements": [
            {"tariff_code": DUAL_TARIFF, "valid_from": epoch_to_iso(0)},
            {"tariff_code": DUAL_TARIFF, "valid_from": "soon"},
        ]
    }
    promotion = {
        "start": epoch_to_iso(NOON),
        "end": epoch_to_iso(NOON + 1800),
        "price_exc_vat": 2,
        "price_inc_vat": 2,
    }
    fast_feed_body = {"data": [[NOON + 1800 * slot, 2] for slot in range(7)]}
    documents = {
        "account_docs": [
            document(
                1,
                {"properties": [{"electricity_meter_points": [meter_point]}]},
                account_id=1,
            )
        ],
        "cheap_slot_docs": [
            document(
                1, {"past": [promotion, promotion | {"end": epoch_to_iso(NOON + 900)}]}
            )
        ],
        "rate_pages": [
            make_rate_page(1, "day", 30, NOON - HOUR),
            make_rate_page(2, "night", 8, NOON - HOUR),
        ],
        "consumption_pages": [
            make_consumption_page(
                1, 1, (NOON, NOON + 1800), (NOON + 1800, NOON + HOUR)
            ),
            make_consumption_page(2, 2, (NOON - DAY, NOON - DAY + 1800)),
            document(3, "<html>", meter="M1", page=1, **SUPPLY),
        ],
        "fast_feed_docs": [
            document(1, fast_feed_body, endpoint="readings", **SUPPLY),
            document(2, fast_feed_body, endpoint="current", **SUPPLY),
        ],
    }
    for source, rows in documents.items():
        write_json(landing_dir / f"{source}.json" / "first.json", rows * 2)
    return str(landing_dir)


def snapshot_tables(store):
    return {
        layout.name: collect_sorted(store[layout].read())
        for layout in REFRESH_OUTPUT_TABLES
    }


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return DataDirectory(
        spark, write_landing_data(tmp_path_factory.mktemp("landing")), "json"
    )


@pytest.fixture(scope="module")
def refreshed(spark, landing, tmp_path_factory):
    """Return a store populated by one uninterrupted CLI refresh."""
    path = str(tmp_path_factory.mktemp("refreshed"))
    main(
        [
            "refresh",
            "--store",
            path,
            "--input",
            landing.path,
            "--input-format=json",
            "--promotions",
            f"--now={NOW}",
        ]
    )
    return TableStore(spark, path)


def test_refresh_bills_settled_and_provisional_readings(refreshed):
    bills = collect_sorted(
        refreshed[DAILY_BILLS].read(),
        "period",
        "kwh_total",
        "kwh_offpeak",
        "provisional_kwh",
        "cost",
    )
    assert bills == [("2025-01-09", 10, 1, 8, Decimal("2.72"))]


def test_rejected_records_are_quarantined_once(refreshed):
    documents_df, entries_df = (
        refreshed[layout].read()
        for layout in (layouts.UNREADABLE_DOCUMENTS, layouts.REJECTED_ENTRIES)
    )
    assert collect_sorted(documents_df, "source", "meter", "body", "reason") == [
        ("consumption_pages", "M1", "<html>", "not_json")
    ]
    assert collect_sorted(entries_df, "source", "reason") == [
        ("account_docs", "bad_time"),
        ("cheap_slot_docs", "too_short"),
    ]
    assert collect_sorted(
        refreshed[UNPRICED_READINGS].read(), "interval_start", "reason"
    ) == [(NOON - DAY, "no_price")]


def test_prices_can_be_imported_without_readings(store, landing):
    main(
        [
            "import-prices",
            "--store",
            store.path,
            "--input",
            landing.path,
            "--input-format=json",
            "--promotions",
        ]
    )
    assert [
        store[layout].read().count() for layout in (TARIFF, PRICE, REDUCED_RATES, USAGE)
    ] == [1, 2, 1, 0]


def test_cli_passes_import_options_to_the_job(store, landing):
    io_args = ["--store", store.path, "--input", landing.path, "--input-format=json"]
    main(
        [
            "import-supplier",
            *io_args,
            "--page-limit=1",
            "--night=12:30-14:00",
            "--offpeak-threshold=7.5",
        ]
    )
    main(
        [
            "import-fast-feed",
            *io_args,
            "--night=12:30-14:00",
            f"--now={NOON + HOUR + 60}",
        ]
    )

    usage = collect_sorted(
        store[USAGE].read(), "interval_start", "reduced_rate_inc_vat"
    )
    assert usage == [(NOON, 30), (NOON + 1800, 8), (NOON + HOUR, 8)]
    assert collect_sorted(store[TARIFF].read(), "offpeak_threshold") == [
        (Decimal("7.5"),)
    ]
    assert not store[REDUCED_RATES].exists()
    assert store[UNPRICED_READINGS].read().isEmpty()


@pytest.mark.parametrize(
    "option", ["--night=0030-0730", "--zone=Nowhere/Special", "--input-format=xml"]
)
def test_invalid_options_are_rejected_before_any_write(tmp_path, option):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--store", str(tmp_path), "--input", str(tmp_path), option])
    assert not any(tmp_path.iterdir())


def test_create_tables_defaults_missing_columns_and_records_rejection_reasons(
    spark, store
):
    sources = {
        "tariff": make_df(
            spark,
            "account_id int, tariff string, valid_from string, valid_to bigint",
            [
                (1, FLAT_TARIFF, "0", OPEN_END_EPOCH),
                (2, FLAT_TARIFF, "soon", OPEN_END_EPOCH),
                (3, FLAT_TARIFF, "-1", 5),
                (4, "x" * 129, "9", 5),
            ],
        ),
        "price": make_df(spark, "unit_rates", [rate(20)]).drop("rate_type", "comment"),
        "saving_session": make_df(
            spark,
            "session_id int, account_id int, code string, start_at int, end_at int",
            [(1, 1, "SAVE", -5, 5)],
        ),
        "usage": make_df(
            spark,
            "meter_readings",
            [reading(NOON, 1, 1), reading(NOON, 2, 2, meter="fast-feed")],
        ),
    }

    counts_df = create_tables(store, sources)

    assert collect_sorted(counts_df) == [
        ("price", 1, 0, 0, 1),
        ("reduced_rates", 0, 0, 0, 0),
        ("saving_session", 1, 0, 0, 1),
        ("tariff", 4, 3, 0, 1),
        ("usage", 2, 0, 1, 1),
    ]
    reasons = collect_sorted(store[layouts.REJECTED_AT_LOAD].read(), "reason")
    assert reasons == [
        ("tariff_too_long",),
        ("valid_from_does_not_fit",),
        ("valid_from_out_of_range",),
    ]
    assert collect_sorted(store[TARIFF].read(), "offpeak_threshold") == [(0,)]
    assert collect_sorted(store[PRICE].read(), "rate_type") == [("standard",)]
    assert collect_sorted(store[layouts.SAVING_SESSION].read(), "points_per_kwh") == [
        (1800,)
    ]
    assert collect_sorted(store[USAGE].read(), "meter", "tariff", "rate_inc_vat") == [
        ("M1", "", None)
    ]


def test_missing_required_column_leaves_tables_unchanged(spark, store):
    with pytest.raises(ValueError, match="value_inc_vat"):
        create_tables(
            store, {"price": make_df(spark, "unit_rates", []).drop("value_inc_vat")}
        )
    assert not store[TARIFF].exists()


def test_existing_tables_are_replaced_only_when_confirmed(store, awkward_tables):
    main(["create-tables", "--store", store.path, "--load", awkward_tables])
    price_history_args = [
        "price-history",
        "--store",
        store.path,
        "--input",
        awkward_tables,
    ]
    for command in (["create-tables", "--store", store.path], price_history_args):
        with pytest.raises(SystemExit, match="1"):
            main(command)
    assert store[USAGE].snapshot().version == 1

    main([*price_history_args, "--confirm"])
    assert collect_sorted(
        store[USAGE].read().selectExpr("price_inc_vat IS NOT NULL").distinct()
    ) == [(True,)]
    main(["create-tables", "--store", store.path, "--confirm"])
    assert store[USAGE].read().isEmpty()


def test_views_are_replaced_without_modifying_tables(spark, refreshed):
    snapshot_before = refreshed[USAGE].snapshot()
    assert len(publish_views(refreshed, settled_only=True)) == 11
    assert collect_sorted(spark.sql("SELECT period, kwh_total FROM billing_e_day")) == [
        ("2025-01-09", 2)
    ]

    publish_views(refreshed, "Pacific/Kiritimati")

    assert collect_sorted(spark.sql("SELECT period, kwh_total FROM billing_e_day")) == [
        ("2025-01-10", 10)
    ]
    assert refreshed[USAGE].snapshot() == snapshot_before


def test_cli_exports_views_and_live_readings(refreshed, landing, tmp_path):
    sql = "SELECT min(period) AS period FROM billing_e_hour"
    main(
        [
            "views",
            "--store",
            refreshed.path,
            "--zone=Asia/Tokyo",
            "--sql",
            sql,
            "--out",
            str(tmp_path / "hours"),
        ]
    )
    main(
        [
            "current",
            "--input",
            landing.path,
            "--input-format=json",
            "--format=JSON",
            "--out",
            str(tmp_path / "live"),
        ]
    )

    assert [path.read_text() for path in tmp_path.glob("hours/*.csv")] == [
        "period\n2025-01-09 21:00:00\n"
    ]
    live_readings = [
        json.loads(path.read_text()) for path in tmp_path.glob("live/*.json")
    ]
    assert live_readings == [SUPPLY | {"read_at": NOON, "reading": 2}]


def test_cli_runs_predefined_queries(spark, awkward_tables, tmp_path, capsys):
    main(
        [
            "query",
            "tariffs.supply_start",
            "--input",
            awkward_tables,
            "--format=parquet",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    main(["resources", "--input", awkward_tables])

    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "account_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert "électricité" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["query", "tariffs.no_such_query", "--input", awkward_tables])


def test_cli_passes_now_zone_and_period_to_queries(spark, tmp_path):
    def run_query(*command):
        output_path = str(tmp_path / "out" / str(len(list(tmp_path.glob("out/*")))))
        main(
            [
                *command,
                "--input",
                str(tmp_path),
                "--format=parquet",
                "--out",
                output_path,
            ]
        )
        return spark.read.parquet(output_path)

    write_tables(
        tmp_path,
        agreements=[
            make_agreement(FLAT_TARIFF, end=at("2025-06-01")),
            make_agreement(DUAL_TARIFF, start=at("2025-06-01")),
        ],
        unit_rates=[rate(20)],
        meter_readings=[reading(NOON, received_at=epoch_to_datetime(NOON + HOUR))],
        energy_samples=[sample(1, NOON)],
    )
    assert collect_sorted(run_query("query", "tariffs.current_tariff"), "tariff") == [
        (DUAL_TARIFF,)
    ]
    assert collect_sorted(
        run_query("query", "tariffs.current_tariff", f"--now={NOW}"), "tariff"
    ) == [(FLAT_TARIFF,)]
    status_df = run_query("status", f"--now={NOW + 59}", "--zone=Asia/Tokyo")
    assert collect_sorted(status_df, "fill_from", "fill_to", "month_pence") == [
        ("2025-01-09T21:30:00", "2025-01-10T00:00:00", 21)
    ]
    assert collect_sorted(run_query("resample"), "period", "interval_end") == [
        ("PT30M", NOON + 1800)
    ]
    daily_df = run_query(
        "query", "readings.usage_by_period", "--period=P1D", "--zone=Asia/Tokyo"
    )
    assert collect_sorted(daily_df, "interval_end") == [(NOW,)]


def test_supply_status_counts_readings_received_before_now_in_the_local_month(
    spark, tmp_path
):
    midnight = at("2025-05-01")
    now = midnight + 2 * HOUR
    earlier = epoch_to_datetime(midnight + HOUR)
    readings = [
        reading(midnight - 1800, 1, seq=1, received_at=earlier),
        reading(midnight, 2, seq=2, received_at=earlier, meter="fast-feed"),
        reading(midnight, 7, seq=3, received_at=epoch_to_datetime(now)),
    ]
    data_dir = write_tables(
        tmp_path,
        agreements=[make_agreement()],
        unit_rates=[rate(20)],
        meter_readings=readings,
    )

    def collect_status(*args):
        return collect_sorted(
            supply_status(spark, data_dir, *args),
            "fill_from",
            "month_pence",
            "provisional_pence",
        )

    assert collect_status(now, "UTC") == [("2025-05-01T00:00:00", 42, 42)]
    assert collect_status(now, "Europe/London") == [("2025-05-01T01:00:00", 63, 42)]
    assert collect_status(now + 1, "UTC") == [("2025-05-01T00:30:00", 147, 0)]
