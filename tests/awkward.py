"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed response bodies. Readings cluster around both
daylight saving transitions, the year boundary and the default as-of time.
"""

import itertools
import json
import random

from tallywatt.plans.inputs import AS_OF
from tallywatt.schemas import INPUT_SCHEMAS, OPEN_END_EPOCH
from tests.support import (
    DUAL_TARIFF,
    FLAT_TARIFF,
    GAS_FLAT_TARIFF,
    make_agreement,
    at,
    document,
    to_decimal,
    epoch_to_iso,
    epoch_to_datetime,
    make_rate_override,
    rate,
    reading,
    sample,
    write_parquet,
)

BOUNDARY_DAYS = [
    at(day)
    for day in (
        "2024-10-26 18:00",
        "2024-12-31 18:00",
        "2025-03-29 18:00",
        "2025-04-09 18:00",
    )
]
ACCOUNTS = (1, 2, 3, 4)
TARIFFS = (
    FLAT_TARIFF,
    DUAL_TARIFF,
    GAS_FLAT_TARIFF,
    "E-1R-HALF-24-A",
    'E-1R-"É", B -B',
    "EX",
    "GX-1R-OLD-A",
    "e-1r-flat-24-a",
    "HOLD",
)
SUPPLIES = [
    {"account_id": account, "fuel": fuel, "meter_point": meter_point}
    for account in (*ACCOUNTS, 5)
    for fuel, meter_point in (
        ("electricity", "001"),
        ("electricity", " 002"),
        ("gas", "001"),
    )
]
MALFORMED_BODIES = (
    None,
    "",
    "  ",
    "<html>Bad gateway</html>",
    '{"detail": "Not found."}',
    "null",
    '{"results": 7}',
)


class EdgeCaseTableGenerator:
    """Seeded generator of edge-case rows, with one method per input table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = itertools.count(1)

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.1 else default

    def instant(self):
        return (
            self.pick(*BOUNDARY_DAYS)
            + 1800 * self.random.randrange(40)
            + self.rarely(0, 1, 420, 900)
        )

    def period(self):
        start = self.instant()
        end = self.pick(
            start + 1800, start + 7200, start + 86400, self.instant(), OPEN_END_EPOCH
        )
        return self.rarely(start, 0, -5), self.rarely(end, start, start - 1800, 2**40)

    def pence(self):
        return self.rarely(
            self.random.randrange(1, 400000) / 10000, 0, -3.0001, 9.5238, 9000
        )

    def kwh(self):
        return self.rarely(
            self.random.randrange(1, 30000) / 10000,
            0,
            -0.0005,
            0.0005,
            99999999.9999,
            None,
        )

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def meter_readings(self):
        rows = []
        for supply_index, supply in enumerate(SUPPLIES):
            consecutive_starts = [
                day + 1800 * slot for day in BOUNDARY_DAYS for slot in range(8, 20)
            ]
            daily_starts = [
                BOUNDARY_DAYS[2] - 86400 * days_back for days_back in range(12)
            ]
            for start in [
                *consecutive_starts,
                *daily_starts,
                *(self.instant() for _ in range(90)),
            ]:
                overrides = self.rarely(
                    {},
                    {"fuel": "Gas"},
                    {"interval_start": None},
                    {"interval_start": -1800},
                )
                meter = (
                    "fast-feed"
                    if supply_index == 4
                    else self.pick("M1", "M1", "m1", "M2", "fast-feed", "fast-feed")
                )
                duration = self.rarely(1800, 0, -1800, 900, 3600, 86400)
                received_at = epoch_to_datetime(
                    start + self.random.uniform(-3600, 12 * 86400)
                )
                row = reading(
                    start,
                    self.kwh(),
                    next(self.ids),
                    duration,
                    meter=meter,
                    received_at=received_at,
                    **supply,
                )
                rows.append(row | overrides)
        return self.with_repeats(rows)

    def energy_samples(self):
        rows = [
            sample(
                next(self.ids),
                self.instant() + self.pick(0, 0, 0.5, 300, 1799, 1799.9),
                self.kwh(),
                **supply,
            )
            | self.rarely({}, {"sampled_at": None}, {"fuel": "Gas"})
            for supply in SUPPLIES
            for _ in range(60)
        ]
        return self.with_repeats(rows)

    def agreements(self):
        keys = {
            (tariff, 0, OPEN_END_EPOCH, account)
            for account, tariff in (
                (1, FLAT_TARIFF),
                (1, GAS_FLAT_TARIFF),
                (2, DUAL_TARIFF),
                (2, FLAT_TARIFF),
            )
        }
        keys |= {
            (self.pick(*TARIFFS), *self.period(), account)
            for account in ACCOUNTS
            for _ in range(16)
        }
        keys |= {(DUAL_TARIFF, AS_OF - 7200, AS_OF, 3), (FLAT_TARIFF, AS_OF, AS_OF, 4)}
        return [
            make_agreement(*key[:3], self.pick(10, 10, 0, 20), key[3])
            for key in sorted(keys)
        ]

    def unit_rates(self):
        series = [
            (DUAL_TARIFF, "day"),
            (DUAL_TARIFF, "night"),
            (FLAT_TARIFF, "peak"),
            *((tariff, "standard") for tariff in TARIFFS[:6]),
        ]
        keys = {
            (tariff, *self.period(), register)
            for tariff, register in series
            for _ in range(15)
        }
        keys |= {
            (FLAT_TARIFF, 0, OPEN_END_EPOCH, "standard"),
            (DUAL_TARIFF, 0, OPEN_END_EPOCH, "day"),
        }
        keys |= {
            (TARIFFS[3], start, start + 1800, "standard")
            for start in (self.instant() for _ in range(200))
        }
        return [
            rate(self.pence(), *key, comment=self.rarely(None, "", "x" * 129))
            for key in sorted(keys)
        ]

    def reduced_rates(self):
        starts = sorted({self.instant() for _ in range(30)})
        return [
            make_rate_override(
                self.pence(),
                start,
                start + self.pick(1800, 1800, 900, 10800, 0),
                self.pick(None, "", " Café "),
            )
            for start in starts
        ]

    def saving_sessions(self):
        starts = [
            self.rarely(self.instant(), BOUNDARY_DAYS[2], 2**31) for _ in range(60)
        ]
        return [
            (
                next(self.ids),
                self.pick(*ACCOUNTS, 9),
                self.rarely("SAVE", " save", "x" * 51),
                start,
            )
            + (
                start + self.pick(3600, 7200, 90000, 0, -60),
                self.pick(1800, -7),
                None,
                self.pick(1807, 7, -1, None),
            )
            for start in starts
        ]

    def dispatches(self):
        def make_bounds():
            start = self.instant()
            return {
                "start_at": self.rarely(start, None),
                "end_at": self.rarely(start + 3600, None, start, start - 60),
            }

        rows = [
            {"dispatch_id": next(self.ids), **self.pick(*SUPPLIES), **make_bounds()}
            | {
                "slots": self.rarely(
                    [
                        self.rarely(make_bounds(), None)
                        for _ in range(self.pick(0, 2, 30))
                    ],
                    None,
                )
            }
            for _ in range(150)
        ]
        return self.with_repeats(rows)

    def documents(self, count, make_body, make_request):
        def make_response_text():
            payload = json.dumps(make_body())
            return self.rarely(
                self.rarely(
                    payload, payload[:-1], payload[: len(payload) // 2], payload + " x"
                ),
                *MALFORMED_BODIES,
            )

        def make_document(doc_id):
            """Build a document. Fetch times span four days and ignore id order, to simulate late-arriving data."""
            return document(
                doc_id,
                make_response_text(),
                **make_request(),
                fetched_at=epoch_to_datetime(AS_OF - doc_id * 5 % 8 * 43_200),
            )

        return self.with_repeats([make_document(next(self.ids)) for _ in range(count)])

    def entries(self, make_entry, upper_bound=12):
        return [
            self.rarely(make_entry(), None)
            for _ in range(self.random.randrange(upper_bound))
        ]

    def time_text(self, epoch_seconds):
        with_offset = epoch_to_iso(epoch_seconds + 3600).replace("Z", "+01:00")
        return self.rarely(
            self.pick(epoch_to_iso(epoch_seconds), with_offset),
            None,
            "",
            "soon",
            "2025-02-30T00:00:00Z",
        )

    def number(self, default):
        return self.rarely(default, 0.12345, -0.00005, 1e-05, 1e20, None)

    def span(self, start_field, end_field, *durations):
        start = self.instant()
        end = start + self.rarely(self.pick(*durations), 0, -1800)
        return {start_field: self.time_text(start), end_field: self.time_text(end)}

    def account_docs(self):
        def make_agreement_entry():
            return {"tariff_code": self.rarely(self.pick(*TARIFFS), None)} | self.span(
                "valid_from", "valid_to", 86400
            )

        def make_meter_points(id_field):
            def make_meter_point():
                meters = self.entries(
                    lambda: {"serial_number": self.pick("M1", "m1", "", None)}, 4
                )
                return {
                    id_field: self.pick("001", None),
                    "meters": meters,
                    "agreements": self.entries(make_agreement_entry, 4),
                }

            return self.rarely(self.entries(make_meter_point, 4), None)

        def make_property():
            return {
                "electricity_meter_points": make_meter_points("mpan"),
                "gas_meter_points": make_meter_points("mprn"),
            }

        return self.documents(
            30,
            lambda: {"properties": self.entries(make_property, 4)},
            lambda: {"account_id": self.random.randrange(1, 9)},
        )

    def page(self, make_entry):
        return {
            "next": self.pick(None, "", "more"),
            "results": self.entries(make_entry),
        }

    def rate_pages(self):
        def make_entry():
            values = {
                "value_exc_vat": self.number(self.pence()),
                "value_inc_vat": self.number(self.pence()),
            }
            return self.span("valid_from", "valid_to", 1800, 7200) | values

        def make_request():
            register = self.pick("standard", "standard", "day", "night", "Day")
            return {
                "tariff": self.pick(*TARIFFS[:4]),
                "rate_type": register,
                "page": self.pick(1, 2, 3, 4),
            }

        return self.documents(40, lambda: self.page(make_entry), make_request)

    def consumption_pages(self):
        def make_entry():
            return self.span("interval_start", "interval_end", 1800) | {
                "consumption": self.number(self.kwh())
            }

        def make_request():
            meter_params = {
                "meter": self.rarely("M1", "M2", "fast-feed"),
                "page": self.pick(1, 2, 3, 4),
            }
            return (
                self.pick(*SUPPLIES[:4])
                | meter_params
                | self.rarely({}, {"fuel": "Electricity"})
            )

        return self.documents(80, lambda: self.page(make_entry), make_request)

    def cheap_slot_docs(self):
        def make_entry():
            times = self.span("start", "end", 900, 1800, 4500)
            if self.pick(True, False):
                times = {
                    name: text and text[:19].replace("T", self.pick("T", " "))
                    for name, text in times.items()
                }
            prices = {
                "price_exc_vat": self.number(self.pence()),
                "price_inc_vat": self.number(self.pence()),
            }
            return times | prices | {"reason": self.pick(None, "", "Windy")}

        def make_body():
            return {
                name: self.rarely(self.entries(make_entry), None)
                for name in ("upcoming", "past")
            }

        return self.documents(20, make_body, dict)

    def fast_feed_docs(self):
        def make_readings_body():
            def make_data_point():
                data_point = [
                    self.instant() + self.rarely(0, 0.75),
                    self.number(self.pick(self.kwh(), -3.5)),
                ]
                return self.rarely(data_point, [], data_point[:1], [None, 1])

            return {"data": self.entries(make_data_point, 20)}

        def make_resource():
            return {
                "resourceId": self.pick("r1", "r2", None),
                "name": self.pick(" Gas ", "électricité", None),
            }

        def make_supply_request():
            endpoint = {
                "endpoint": self.rarely(self.pick("readings", "current"), "Readings")
            }
            return (
                endpoint
                | self.pick(*SUPPLIES)
                | self.rarely({}, {"fuel": None}, {"meter_point": None})
            )

        def make_account_request_factory(endpoint):
            return lambda: {
                "endpoint": endpoint,
                "account_id": self.pick(*ACCOUNTS),
                "entity_id": self.pick("a", "b"),
            }

        def make_entities_body():
            return self.entries(lambda: {"veId": self.pick("a", "A", "b", None)}, 8)

        return [
            *self.documents(150, make_readings_body, make_supply_request),
            *self.documents(
                12, make_entities_body, make_account_request_factory("entities")
            ),
            *self.documents(
                20,
                lambda: {"resources": self.entries(make_resource, 4)},
                make_account_request_factory("entity"),
            ),
        ]

    def calorific_values(self):
        def make_row(row_id):
            value = self.rarely(
                to_decimal(self.random.randrange(380_000, 410_000) / 10_000),
                None,
                to_decimal(0),
                to_decimal(-1),
            )
            return (
                row_id,
                self.pick("A", "a", " A ", "B"),
                self.pick(*BOUNDARY_DAYS) // 86400 * 86400,
                value,
            )

        return [make_row(row_id) for row_id in range(30)] * 2


def write_edge_case_tables(output_dir, seed=1):
    generator = EdgeCaseTableGenerator(seed)
    for name in INPUT_SCHEMAS:
        write_parquet(output_dir / f"{name}.parquet", name, getattr(generator, name)())
