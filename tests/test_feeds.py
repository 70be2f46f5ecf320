"""Tests for parsing raw API responses. All response bodies, including the malformed ones, are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from tallywatt.schemas import OPEN_END_EPOCH
from tallywatt.sources import supplier_feed
from tallywatt.sources.exports import export
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.landed import (
    get_valid_entries,
    get_rejected_entries,
    get_unreadable_documents,
)
from tests.support import (
    FLAT_TARIFF,
    GAS_FLAT_TARIFF,
    at,
    document,
    make_df,
    epoch_to_iso,
    collect_sorted,
)

NOON = at("2024-01-04 12:00")
SUPPLY = {"account_id": 1, "fuel": "electricity", "meter_point": "007"}


def parse(spark, source, *bodies, **request):
    documents = [
        document(doc_id, body, **request) for doc_id, body in enumerate(bodies)
    ]
    return supplier_feed.BODY_SCHEMAS[source].parse(make_df(spark, source, documents))


def test_unreadable_documents_report_rejection_reason(spark):
    reasons = {
        None: "empty",
        "": "empty",
        " ": "not_json",
        "<html></html>": "not_json",
        '{"results": [{"consumption": 1}], "next": ': "not_json",
        '{"results": []': "not_json",
        '{"results": []}}': "not_json",
        '{"results": []} and more': "not_json",
        '{"results": []}{"results": []}': "not_json",
        '{"results": [{"consumption": 1}]},"next":null': "not_json",
        '{"results": []},"ended":true}<html>': "not_json",
        '{"results": []},"body":{"results": []}': "not_json",
        '{"results": []},"1":null}}<html>': "not_json",
        '"error","code":5': "not_json",
        "{'results': []}": "not_json",
        '{"results": [{"consumption": NaN}]}': "not_json",
        '{"detail": "Not found."}': "wrong_shape",
        '{"results": null}': "wrong_shape",
        '{"results": {}}': "wrong_shape",
        '{"results": ""}': "wrong_shape",
        '[{"results": []}]': "wrong_shape",
        "null": "wrong_shape",
        "7": "wrong_shape",
    }
    readable_bodies = [
        '{"results": []}',
        ' {"extra": 1, "results": [null, {"consumption": 1e99}]}\n',
    ]
    unreadable_df = get_unreadable_documents(
        parse(spark, "consumption_pages", *reasons, *readable_bodies),
        "consumption_pages",
    )
    assert collect_sorted(unreadable_df, "doc_id", "body", "reason") == [
        (doc_id, *case) for doc_id, case in enumerate(reasons.items())
    ]


def test_extracts_only_first_meter_points_of_first_property(spark):
    def make_meter_point(serial, *tariff_codes):
        agreements = [
            {"tariff_code": code, "valid_from": epoch_to_iso(NOON)}
            for code in tariff_codes
        ]
        return {
            "mpan": "1",
            "mprn": "2",
            "meters": [{"serial_number": serial}],
            "agreements": agreements,
        }

    first_property = {
        "electricity_meter_points": [
            make_meter_point("A", FLAT_TARIFF, FLAT_TARIFF),
            make_meter_point("B", "x"),
        ],
        "gas_meter_points": [make_meter_point("A", GAS_FLAT_TARIFF)],
    }
    second_property = {"gas_meter_points": [make_meter_point("C", "y")]}
    accounts_df = parse(
        spark,
        "account_docs",
        {"properties": [first_property, second_property]},
        "",
        account_id=1,
    )

    assert collect_sorted(supplier_feed.extract_account_meters(accounts_df)) == [
        (1, "A", "gas", "2")
    ]
    assert collect_sorted(
        get_valid_entries(supplier_feed.extract_agreement_entries(accounts_df)),
        "entry_no",
        "tariff",
        "valid_to",
    ) == [
        (0, FLAT_TARIFF, OPEN_END_EPOCH),
        (1, FLAT_TARIFF, OPEN_END_EPOCH),
        (2, GAS_FLAT_TARIFF, OPEN_END_EPOCH),
    ]


def test_invalid_rates_are_rejected_without_affecting_valid_entries(spark):
    intervals = [(NOON, NOON - 1), (NOON, NOON)]
    entries = [
        {"valid_from": epoch_to_iso(start), "valid_to": epoch_to_iso(end)}
        for start, end in intervals
    ]
    entries += [
        {"valid_to": ""},
        {"valid_from": "unknown"},
        {"value_inc_vat": 9999.99995},
    ]
    body = {
        "results": [
            {"value_exc_vat": 0.12345, "value_inc_vat": -0.12345} | entry
            for entry in entries
        ]
    }

    entries_df = supplier_feed.extract_rate_entries(
        parse(spark, "rate_pages", body, tariff=FLAT_TARIFF, rate_type="standard")
    )

    assert collect_sorted(
        get_valid_entries(entries_df),
        "entry_no",
        "valid_from",
        "valid_to",
        "value_inc_vat",
    ) == [
        (1, NOON, NOON, Decimal("-0.1235")),
        (2, 0, OPEN_END_EPOCH, Decimal("-0.1235")),
    ]
    reasons = collect_sorted(
        get_rejected_entries(entries_df, "rate_pages"), "entry_no", "reason"
    )
    assert reasons == [(0, "bad_interval"), (3, "bad_time"), (4, "bad_value")]


@pytest.mark.parametrize(
    ("source", "kept"), [("rate_pages", []), ("consumption_pages", [(1, False)])]
)
def test_zero_page_limit_keeps_only_first_consumption_page(spark, source, kept):
    pages_df = make_df(
        spark,
        source,
        [document(page, {"next": "more", "results": []}, page=page) for page in (1, 2)],
    )
    assert (
        collect_sorted(
            supplier_feed.summarise_pages(pages_df, source, limit=0),
            "page",
            "cut_short",
        )
        == kept
    )


def test_malformed_json_line_fails_the_job(spark, tmp_path):
    (tmp_path / "account_docs.json").write_text('{"doc_id": 1, "account_id": 1, "bo')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        DataDirectory(spark, str(tmp_path), "json").read("account_docs").collect()


@pytest.mark.parametrize("file_format", ["JSON", "csv"])
def test_export_round_trips_edge_case_strings_and_never_overwrites(
    spark, tmp_path, file_format
):
    values = [
        "007",
        " padded ",
        "",
        None,
        'say "a, b"',
        "two\nlines",
        "back\\slash",
        "électricité",
    ]
    df = make_df(spark, "place int, meter_point string", list(enumerate(values)))

    assert collect_sorted(export(df, str(tmp_path / "out"), file_format)) == list(
        enumerate(values)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(df, str(tmp_path / "out"), file_format)
