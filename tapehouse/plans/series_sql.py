"""DuckDB reference queries for the jobs in `series`."""

from tapehouse.plans.common_sql import CLOSE_SIGNALS, FEED, RETURNS, VALUES, signals

_NO_VALUES = "'No numeric values found for the requested indicator.'"
_WITHIN_BOUNDS = (
    "(start_ts IS NULL OR start_ts <= ts) AND (end_ts IS NULL OR ts <= end_ts)"
)
_INDICATOR_SIGNALS = signals("numbers", "asset_id, source_id, indicator")

SERIES_DETAILS = f"""
WITH {VALUES},
listed AS (
    SELECT * FROM all_series
    UNION
    SELECT asset_id, source_id FROM series_requests WHERE operation = 'details'
),
fields AS (
    SELECT asset_id, source_id, string_agg(DISTINCT indicator, ',' ORDER BY indicator) AS joined
    FROM point_members
    GROUP BY ALL
)
SELECT asset_id, source_id, count(ts) AS count, min(ts) AS first_timestamp,
    max(ts) AS last_timestamp, coalesce(joined, '') AS indicator_fields
FROM listed
LEFT JOIN fields USING (asset_id, source_id)
LEFT JOIN observations USING (asset_id, source_id)
GROUP BY ALL
"""

SERIES_HEAD = """
SELECT asset_id, source_id,
    (row_number() OVER (PARTITION BY asset_id, source_id ORDER BY ts) - 1)::INT AS position,
    ts, record_id, indicators
FROM observations
WHERE ts BETWEEN TIMESTAMP '2026-02-01' AND TIMESTAMP '2026-06-01'
QUALIFY position < 500
"""

SERIES_POSITION = f"""
WITH {VALUES}
SELECT record_id, asset_id, source_id, ts, idx FROM points
"""

INDICATOR_VALUES = f"""
WITH {VALUES}
SELECT asset_id, source_id, ts, indicator, idx, value FROM numbers
"""

SIMPLE_RETURNS = f"""
WITH {RETURNS}
SELECT * FROM point_returns
"""

DOWNSAMPLE_SERIES = f"""
WITH {VALUES},
bucketed AS (
    SELECT *, count(*) OVER (PARTITION BY asset_id, source_id) AS n,
        (row_number() OVER (PARTITION BY asset_id, source_id ORDER BY ts) - 1) * 125 // n AS bucket
    FROM closes
)
SELECT asset_id, source_id, ts, value
FROM bucketed
WINDOW b AS (PARTITION BY asset_id, source_id, bucket)
QUALIFY n <= 500 OR 1 IN (
    row_number() OVER (b ORDER BY ts), row_number() OVER (b ORDER BY ts DESC),
    row_number() OVER (b ORDER BY value, ts), row_number() OVER (b ORDER BY value DESC, ts))
"""

SERIES_SUMMARY = f"""
WITH {CLOSE_SIGNALS}
SELECT asset_id, source_id, coalesce(n, 0) AS count, min, max, average, first, last,
    if(n IS NULL, {_NO_VALUES}, NULL) AS message
FROM close_signals
"""

SERIES_TREND = f"""
WITH {CLOSE_SIGNALS}
SELECT asset_id, source_id, coalesce(direction, 'unknown') AS direction,
    last - first AS absolute_change, percent_change, first, last,
    if(n IS NULL, 'At least two values are required.', NULL) AS message
FROM all_series
LEFT JOIN (SELECT * FROM close_signals WHERE n >= 2) USING (asset_id, source_id)
"""

SERIES_FORECAST = f"""
WITH {CLOSE_SIGNALS},
fits AS (
    SELECT asset_id, source_id, n, last, forecast, slope, intercept, max(abs(value)) AS largest,
        sqrt(avg((value - intercept - slope * idx) ** 2)) AS rmse
    FROM close_signals JOIN closes USING (asset_id, source_id)
    WHERE n >= 2
    GROUP BY ALL
)
SELECT asset_id, source_id, n AS training_rows, last AS last_value, forecast AS forecast_next_value,
    slope AS model_slope, intercept AS model_intercept,
    if(rmse < largest * 1e-6, 0, rmse) AS training_rmse,
    if(n IS NULL, 'At least two values are required.', NULL) AS message
FROM all_series LEFT JOIN fits USING (asset_id, source_id)
"""

RISK_SIGNAL = f"""
WITH {CLOSE_SIGNALS}
SELECT asset_id, source_id, coalesce(risk, 'unknown') AS risk, volatility, last_return,
    n AS observations, returns AS return_observations,
    if(n IS NULL, 'At least three values are required.', NULL) AS message
FROM all_series
LEFT JOIN (SELECT * FROM close_signals WHERE n >= 3) USING (asset_id, source_id)
"""

SERIES_SCORECARD = f"""
WITH {VALUES}
SELECT asset_id, source_id, indicator, n AS count, average, percent_change, direction, forecast,
    volatility, last_return, risk
FROM ({_INDICATOR_SIGNALS})
"""

REFRESH_SERIES_SUMMARIES = f"""
WITH {VALUES}, {FEED},
combined AS (
    SELECT asset_id, source_id, ts, value, false AS is_new
    FROM observations LEFT JOIN closes USING (asset_id, source_id, ts)
    UNION ALL
    SELECT asset_id, source_id, ts, value, true FROM new_feed
)
SELECT asset_id, source_id,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS action,
    count(*) FILTER (is_new) AS new_points, count(value) AS count, min(value) AS min,
    max(value) AS max, avg(value) AS average, arg_min(value, ts) AS first,
    arg_max(value, ts) AS last
FROM combined
GROUP BY asset_id, source_id
"""

REFRESH_SERIES_SIGNALS = f"""
WITH {VALUES}, {FEED},
combined AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, source_id ORDER BY ts) - 1 AS idx
    FROM (
        SELECT asset_id, source_id, ts, value
        FROM observations LEFT JOIN closes USING (asset_id, source_id, ts)
        UNION ALL
        SELECT asset_id, source_id, ts, value FROM new_feed
    )
),
combined_closes AS (SELECT * FROM combined WHERE value IS NOT NULL),
combined_signals AS ({signals("combined_closes", "asset_id, source_id")}),
errors AS (
    SELECT asset_id, source_id, max(abs(value)) AS largest,
        sqrt(avg((value - intercept - slope * idx) ** 2)) AS rmse
    FROM combined_signals JOIN combined_closes USING (asset_id, source_id)
    GROUP BY ALL
)
SELECT asset_id, source_id, coalesce(n, 0) AS count, min, max, average, first, last,
    coalesce(direction, 'unknown') AS direction, if(n >= 2, last - first, NULL) AS absolute_change,
    percent_change, forecast AS forecast_next_value, slope AS model_slope,
    intercept AS model_intercept, if(rmse < largest * 1e-6, 0, rmse) AS training_rmse,
    coalesce(risk, 'unknown') AS risk, volatility, last_return
FROM (SELECT DISTINCT asset_id, source_id FROM combined)
LEFT JOIN combined_signals USING (asset_id, source_id)
LEFT JOIN errors USING (asset_id, source_id)
"""

SERIES_RANGE_REQUESTS = f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY ts) - 1)::INT AS position,
    record_id, ts, indicators, quality, provenance
FROM series_requests JOIN observations USING (asset_id, source_id)
WHERE operation = 'points' AND coalesce(row_limit, 500) BETWEEN 1 AND 10000 AND {_WITHIN_BOUNDS}
QUALIFY position < coalesce(row_limit, 500)
"""

SUMMARY_REQUESTS = f"""
WITH {VALUES}
SELECT request_id, coalesce(r.indicator, 'close') AS indicator, count(value) AS count,
    min(value) AS min, max(value) AS max, avg(value) AS average, arg_min(value, ts) AS first,
    arg_max(value, ts) AS last, if(count(value) = 0, {_NO_VALUES}, NULL) AS message
FROM series_requests r
LEFT JOIN numbers n ON n.asset_id = r.asset_id AND n.source_id = r.source_id
    AND n.indicator = coalesce(r.indicator, 'close') AND {_WITHIN_BOUNDS}
WHERE operation = 'summary'
GROUP BY request_id, r.indicator
"""

ANALYTICS_REQUESTS = f"""
WITH {VALUES}
SELECT request_id, operation, coalesce(n, 0) AS value_count,
    CASE operation WHEN 'trend' THEN percent_change WHEN 'risk' THEN volatility
        ELSE forecast END AS result,
    CASE WHEN result IS NULL THEN 'unknown' WHEN operation = 'trend' THEN direction
        WHEN operation = 'risk' THEN risk ELSE '' END AS label
FROM series_requests r
LEFT JOIN ({_INDICATOR_SIGNALS}) s ON s.asset_id = r.asset_id AND s.source_id = r.source_id
    AND s.indicator = coalesce(r.indicator, 'close')
WHERE operation IN ('trend', 'forecast', 'risk')
"""

LATEST_PRICE_LOOKUPS = f"""
WITH {VALUES},
prices AS (SELECT * FROM numbers WHERE indicator IN ('close', 'quoted_price'))
SELECT lookup_id, value AS price, ts AS price_ts, source_id
FROM catalog_lookups
LEFT JOIN prices ON asset_id = entity_id AND (as_of IS NULL OR ts <= as_of)
WHERE entity = 'asset'
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY ts DESC, source_id, indicator) = 1
"""
