"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from tallywatt.plans.billing_sql import BILLING_DAY
from tallywatt.plans.feeds_sql import NEWEST_LIVE_READINGS
from tallywatt.plans.fragments_sql import READING_KEY, SUPPLY
from tallywatt.plans.imports_sql import LANDED_READINGS
from tallywatt.plans.pricing_sql import (
    USAGE_SELECT_LIST,
    price_provisional_sql,
    price_settled_sql,
)
from tallywatt.plans.readings_sql import (
    PROVISIONAL_READINGS,
    RESAMPLE_HALF_HOURS,
    SETTLED_READINGS,
    TIMED_SAMPLES,
)

STREAM_DAILY_BILLS = BILLING_DAY
STREAM_LATEST_READING = NEWEST_LIVE_READINGS
STREAM_RESAMPLE = RESAMPLE_HALF_HOURS

STREAM_CONSUMPTION_PAGES = (
    f"SELECT {READING_KEY}, meter, consumption, doc_id FROM ({LANDED_READINGS})"
)

STREAM_USAGE_IMPORT = f"""
    FROM (
        SELECT {USAGE_SELECT_LIST}, feed, ingest_seq FROM ({price_settled_sql(SETTLED_READINGS)})
        UNION ALL SELECT {USAGE_SELECT_LIST}, feed, ingest_seq FROM ({price_provisional_sql(PROVISIONAL_READINGS)}))
    QUALIFY row_number() OVER (PARTITION BY {READING_KEY} ORDER BY feed = 'settled' DESC) = 1"""

STREAM_SETTLEMENT_DIFFERENCES = f"""
    SELECT account_id, meter_point, interval_start, interval_end, s.consumption AS settled_kwh,
           p.consumption AS provisional_kwh, (s.consumption - p.consumption)::DECIMAL(22,4) AS difference_kwh
    FROM ({SETTLED_READINGS}) s JOIN ({PROVISIONAL_READINGS}) p USING ({READING_KEY})
    WHERE fuel = 'electricity' AND s.consumption <> p.consumption"""

STREAM_REPORTING_SPELLS = f"""
    WITH paused AS (
        SELECT *, instant - lag(instant) OVER (PARTITION BY {SUPPLY} ORDER BY instant) >= 1800 AS after_outage
        FROM ({TIMED_SAMPLES})
    ), numbered AS (
        SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY {SUPPLY} ORDER BY instant) AS spell FROM paused
    )
    SELECT {SUPPLY}, min(instant) AS first_at, max(instant) AS last_at, count(*) AS samples,
           coalesce(sum(kwh), 0)::DECIMAL(22,4) AS kwh
    FROM numbered GROUP BY {SUPPLY}, spell"""
