"""DuckDB reference SQL for the ``dispatches`` queries."""

from tallywatt.plans.fragments_sql import utc_time_sql
from tallywatt.plans.pricing_sql import PRICE_SETTLED_READINGS

FLAG_CORE_HOURS = """
    SELECT DISTINCT dispatch_id, account_id, start_at, end_at,
           start_at % 86400 >= 84600 OR start_at % 86400 < 19800 AS start_in_core,
           end_at % 86400 >= 84600 OR end_at % 86400 < 19800 AS end_in_core
    FROM dispatches"""

SNAP_TO_CORE_HOURS = f"""
    SELECT DISTINCT dispatch_id, account_id, meter_point,
           CASE WHEN start_at % 86400 >= 84600 THEN start_at // 86400 * 86400 + 84600
                WHEN start_at % 86400 < 19800 THEN start_at // 86400 * 86400 - 1800 ELSE start_at END AS snapped_start,
           CASE WHEN end_at % 86400 >= 84600 THEN end_at // 86400 * 86400 + 86400 + 19800
                WHEN end_at % 86400 < 19800 THEN end_at // 86400 * 86400 + 19800 ELSE end_at END AS snapped_end,
           strftime({utc_time_sql("snapped_start")}, '%Y-%m-%dT%H:%M:%S+00:00 ~> ')
               || strftime({utc_time_sql("snapped_end")}, '%Y-%m-%dT%H:%M:%S+00:00') AS label
    FROM dispatches WHERE start_at <= end_at"""

EXTEND_DISPATCHES = """
    WITH RECURSIVE walk AS (
        SELECT DISTINCT dispatch_id, account_id, start_at, end_at, end_at AS extended_end, 0 AS slots_taken,
               list_sort([s FOR s IN coalesce(slots, []) IF s.start_at IS NOT NULL AND s.end_at IS NOT NULL]) AS rest
        FROM dispatches
        UNION ALL
        SELECT dispatch_id, account_id, start_at, end_at,
               CASE WHEN extended_end <= rest[1].start_at THEN rest[1].end_at ELSE extended_end END,
               CASE WHEN extended_end <= rest[1].start_at THEN slots_taken + 1 ELSE slots_taken END, rest[2:]
        FROM walk WHERE len(rest) > 0
    )
    SELECT * EXCLUDE (rest), slots_taken > 0 AS extended FROM walk WHERE len(rest) = 0"""

DISPATCH_WINDOW_COSTS = f"""
    WITH snapped AS (
        SELECT * FROM ({SNAP_TO_CORE_HOURS}) WHERE snapped_start < snapped_end
    ), openings AS (
        SELECT DISTINCT account_id, meter_point, snapped_start AS window_start FROM snapped s
        WHERE NOT EXISTS (
            FROM snapped o WHERE o.account_id = s.account_id AND o.meter_point = s.meter_point
                             AND o.snapped_start < s.snapped_start AND o.snapped_end >= s.snapped_start)
    ), members AS (
        SELECT dispatch_id, account_id, meter_point, snapped_end, max(window_start) AS window_start
        FROM snapped JOIN openings USING (account_id, meter_point) WHERE window_start <= snapped_start GROUP BY ALL
    ), windows AS (
        SELECT account_id, meter_point, window_start, max(snapped_end) AS window_end, count(*) AS dispatches
        FROM members GROUP BY ALL
    )
    SELECT w.*, count(consumption) AS readings, coalesce(sum(consumption), 0)::DECIMAL(22,4) AS kwh,
           coalesce(sum(reduced_price_inc_vat), 0)::DECIMAL(26,4) AS cost_pence
    FROM windows w LEFT JOIN ({PRICE_SETTLED_READINGS} WHERE fuel = 'electricity') u
      ON u.account_id = w.account_id AND u.meter_point = w.meter_point
     AND interval_start >= window_start AND interval_end <= window_end
    GROUP BY ALL"""
