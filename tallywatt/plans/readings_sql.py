"""DuckDB SQL equivalents of the exact (non-approximate) ``readings`` queries."""

from tallywatt.plans.fragments_sql import (
    READING_KEY,
    SUPPLY,
    london_time_sql,
    ratio_sql,
    utc_time_sql,
)

VALID_READINGS = """
    SELECT *, CASE WHEN meter = 'fast-feed' THEN 'provisional' ELSE 'settled' END AS feed
    FROM meter_readings
    WHERE fuel IN ('electricity', 'gas') AND consumption IS NOT NULL
      AND 0 <= interval_start AND interval_start < interval_end AND interval_end <= 2147483647"""


def latest_readings_sql(valid_readings: str) -> str:
    """Deduplicate ``valid_readings``, keeping the latest version per reading key and feed."""
    return f"""
        SELECT {SUPPLY}, feed, interval_start, interval_end, arg_max(meter, ingest_seq) AS meter,
               arg_max(consumption, ingest_seq) AS consumption, max(ingest_seq) AS ingest_seq,
               count(DISTINCT ingest_seq) AS versions
        FROM ({valid_readings}) GROUP BY {READING_KEY}, feed"""


LATEST_READINGS = latest_readings_sql(VALID_READINGS)
SETTLED_READINGS = f"SELECT * FROM ({LATEST_READINGS}) WHERE feed = 'settled'"
PROVISIONAL_READINGS = f"SELECT * FROM ({LATEST_READINGS}) WHERE feed = 'provisional'"
SETTLED_HALF_HOURS = f"{SETTLED_READINGS} AND interval_end - interval_start = 1800 AND interval_start % 1800 = 0"

HOT_ACCOUNTS = """
    SELECT account_id, count(*) AS "rows", ceil(count(*) * 200 / sum(count(*)) OVER ())::BIGINT AS salts
    FROM meter_readings GROUP BY account_id QUALIFY salts > 1"""

REJECTED_READINGS = f"""
    SELECT DISTINCT ingest_seq, {SUPPLY}, meter, interval_start, interval_end, consumption,
           CASE WHEN fuel NOT IN ('electricity', 'gas') THEN 'bad_fuel'
                WHEN interval_start IS NULL OR interval_end IS NULL THEN 'no_time'
                WHEN interval_start < 0 OR interval_start >= interval_end OR interval_end > 2147483647
                    THEN 'bad_interval'
                WHEN consumption IS NULL THEN 'no_consumption' END AS reason
    FROM meter_readings WHERE reason IS NOT NULL"""

TIMED_SAMPLES = """
    SELECT DISTINCT *, floor(epoch(sampled_at))::BIGINT AS instant FROM energy_samples WHERE sampled_at IS NOT NULL"""

RESAMPLE_HALF_HOURS = f"""
    SELECT {SUPPLY}, floor(instant / 1800)::BIGINT * 1800 AS interval_start, interval_start + 1800 AS interval_end,
           sum(kwh)::DECIMAL(22,4) AS consumption, count(*) AS samples
    FROM ({TIMED_SAMPLES}) WHERE kwh IS NOT NULL GROUP BY {SUPPLY}, interval_start"""

_PERIOD_BOUNDS = {
    **{
        period: [
            f"(floor(instant / {seconds})::BIGINT + {offset}) * {seconds}"
            for offset in (0, 1)
        ]
        for period, seconds in {"PT15M": 900, "PT1H": 3600}.items()
    },
    **{
        period: [
            f"epoch(timezone('Europe/London', date_trunc('{unit}', {london_time_sql('instant')}) + INTERVAL {offset} {unit}))"
            for offset in (0, 1)
        ]
        for period, unit in {"P1D": "day", "P1W": "week", "P1M": "month"}.items()
    },
}

USAGE_BY_PERIOD = " UNION ALL ".join(
    f"""SELECT '{period}' AS period, {SUPPLY}, ({start})::BIGINT AS interval_start, ({end})::BIGINT AS interval_end,
               sum(kwh)::DECIMAL(22,4) AS consumption, count(*) AS samples
        FROM ({TIMED_SAMPLES}) WHERE kwh IS NOT NULL GROUP BY ALL"""
    for period, (start, end) in _PERIOD_BOUNDS.items()
)

READING_GAPS = f"""
    WITH gaps AS (
        SELECT {SUPPLY}, interval_start AS gap_end, max(interval_end) OVER (
            PARTITION BY {SUPPLY} ORDER BY interval_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
        FROM ({SETTLED_READINGS}) QUALIFY gap_start < gap_end
    )
    SELECT g.account_id, g.fuel, g.meter_point, gap_start, gap_end, gap_end - gap_start AS gap_seconds,
           count(consumption) AS provisional_readings, coalesce(sum(consumption), 0)::DECIMAL(22,4) AS provisional_kwh
    FROM gaps g LEFT JOIN ({PROVISIONAL_READINGS}) p
      ON p.account_id = g.account_id AND p.fuel = g.fuel AND p.meter_point = g.meter_point
     AND interval_start >= gap_start AND interval_end <= gap_end
    GROUP BY ALL"""

PROVISIONAL_ACCURACY = f"""
    SELECT {SUPPLY}, count(s.consumption) AS pairs, count(*) FILTER (p.consumption = s.consumption) AS equal_pairs,
           count(*) FILTER (s.consumption IS NULL) AS unsettled,
           coalesce(sum(s.consumption), 0)::DECIMAL(22,4) AS settled_kwh,
           coalesce(sum(p.consumption) FILTER (s.consumption IS NOT NULL), 0)::DECIMAL(22,4) AS provisional_kwh,
           coalesce(sum(abs(p.consumption - s.consumption)), 0)::DECIMAL(22,4) AS abs_error_kwh,
           first(interval_start ORDER BY abs(p.consumption - s.consumption) DESC, interval_start)
               FILTER (s.consumption IS NOT NULL) AS worst_start
    FROM ({PROVISIONAL_READINGS}) p LEFT JOIN ({SETTLED_READINGS}) s USING ({READING_KEY})
    GROUP BY {SUPPLY}"""

GAS_UNIT_AUDIT = f"""
    SELECT account_id, meter_point, s.meter, count(*) AS readings, sum(s.consumption)::DECIMAL(22,4) AS consumption,
           count(*) FILTER (s.consumption > 0 AND p.consumption > 0) AS pairs,
           count(*) FILTER (s.consumption > 0 AND p.consumption > 5 * s.consumption) AS cubic_pairs,
           CASE WHEN pairs = 0 THEN 'unknown' WHEN cubic_pairs > pairs / 2 THEN 'm3' ELSE 'kwh' END AS unit
    FROM ({SETTLED_READINGS}) s LEFT JOIN ({PROVISIONAL_READINGS}) p USING ({READING_KEY})
    WHERE fuel = 'gas' GROUP BY account_id, meter_point, s.meter"""

METER_CONFLICTS = f"""
    WITH per_meter AS (
        SELECT * FROM ({VALID_READINGS}) WHERE feed = 'settled'
        QUALIFY row_number() OVER (PARTITION BY {READING_KEY}, meter ORDER BY ingest_seq DESC) = 1
    ), marked AS (
        SELECT *, ingest_seq = max(ingest_seq) OVER (PARTITION BY {READING_KEY}) AS kept FROM per_meter
    )
    SELECT {READING_KEY}, count(*) AS meters, max(meter) FILTER (kept) AS kept_meter,
           max(consumption) FILTER (kept) AS kept_consumption,
           string_agg(meter, ',' ORDER BY meter) FILTER (NOT kept) AS lost_meters,
           (sum(consumption) FILTER (NOT kept))::DECIMAL(22,4) AS lost_consumption
    FROM marked GROUP BY {READING_KEY} HAVING count(*) > 1"""

UNUSUAL_DAYS = f"""
    WITH totals AS (
        SELECT {SUPPLY}, {utc_time_sql("interval_start")}::DATE AS usage_date,
               sum(consumption)::DECIMAL(22,4) AS consumption, count(*) AS readings
        FROM ({SETTLED_READINGS}) GROUP BY ALL
    ), judged AS (
        SELECT d.*, list(h.consumption ORDER BY h.consumption)[(count(*) + 1) // 2] AS usual,
               count(*)::INT AS history_days
        FROM totals d JOIN totals h USING ({SUPPLY})
        WHERE h.usage_date BETWEEN d.usage_date - 14 AND d.usage_date - 1 GROUP BY ALL
    )
    SELECT *, CASE WHEN consumption > 3 * usual THEN 'high' ELSE 'low' END AS direction
    FROM judged WHERE history_days >= 5 AND usual > 0 AND (consumption > 3 * usual OR 3 * consumption < usual)"""

PORTFOLIO_DEMAND = f"""
    WITH touched AS (
        SELECT *, unnest(range(interval_start // 1800 * 1800, interval_end, 1800)) AS slot_start
        FROM ({SETTLED_READINGS})
    ), overlapping AS (
        SELECT *, least(interval_end, slot_start + 1800) - greatest(interval_start, slot_start) AS seconds FROM touched
    )
    SELECT fuel, slot_start,
           sum({ratio_sql("consumption * seconds", "interval_end - interval_start", 4, 22)})::DECIMAL(22,4) AS consumption,
           count(DISTINCT (account_id, meter_point)) AS supplies, count(DISTINCT account_id) AS accounts
    FROM overlapping GROUP BY fuel, slot_start"""

LOAD_PROFILE = f"""
    SELECT account_id, fuel, isodow(clock) >= 6 AS weekend, (hour(clock) * 2 + minute(clock) // 30)::INT AS half_hour,
           count(*) AS readings, {ratio_sql("sum(consumption)", "count(*)", 4, 12)} AS mean_kwh,
           list(consumption ORDER BY consumption)[(count(*) + 1) // 2] AS median_kwh,
           list(consumption ORDER BY consumption)[(9 * count(*) + 9) // 10] AS p90_kwh
    FROM (SELECT *, {london_time_sql("interval_start")} AS clock FROM ({SETTLED_HALF_HOURS}))
    GROUP BY account_id, fuel, weekend, half_hour"""

SAVING_SESSION_REDUCTION = f"""
    WITH spans AS (
        SELECT *, unnest(range(11)) AS back FROM saving_sessions WHERE start_at < end_at
    ), used AS (
        SELECT s.*, sum(consumption) AS kwh
        FROM spans s LEFT JOIN ({SETTLED_READINGS} AND fuel = 'electricity') r
          ON r.account_id = s.account_id
         AND interval_start >= start_at - back * 86400 AND interval_end <= end_at - back * 86400
        GROUP BY ALL
    ), totals AS (
        SELECT session_id, account_id, points, points_per_kwh,
               (max(kwh) FILTER (back = 0))::DECIMAL(22,4) AS session_kwh,
               (count(kwh) FILTER (back > 0))::INT AS baseline_days, sum(kwh) FILTER (back > 0) AS baseline_sum
        FROM used GROUP BY ALL
    )
    SELECT session_id, account_id, points, session_kwh, baseline_days,
           {ratio_sql("baseline_sum", "nullif(baseline_days, 0)", 4, 22)} AS baseline_kwh,
           CASE WHEN session_kwh IS NOT NULL AND baseline_kwh IS NOT NULL
                THEN greatest(baseline_kwh - session_kwh, 0)::DECIMAL(22,4) END AS saved_kwh,
           floor(saved_kwh * points_per_kwh)::BIGINT AS expected_points
    FROM totals"""
