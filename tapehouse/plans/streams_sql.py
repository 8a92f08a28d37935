"""DuckDB reference queries for the final results of the jobs in `streams`."""

from tapehouse.plans.common_sql import FEED, PERIODS, VALUES, is_valid_at, signals
from tapehouse.plans.loads_sql import BARS, PAYLOAD_RECORDS

STREAM_PAYLOAD_INGEST = f"""
WITH {PAYLOAD_RECORDS}
SELECT payload_id, section, position, asset_id, source_id, record_time FROM new_records
"""

STREAM_DAILY_BAR_INGEST = f"""
WITH {BARS}
SELECT download_id, asset_id, kept AS kept_bars, count(ts) AS new_bars
FROM succeeded LEFT JOIN new_bars USING (download_id, asset_id)
GROUP BY ALL
"""

STREAM_APPEND_OBSERVATIONS = f"""
WITH {FEED}
SELECT asset_id, source_id, ts, submission_id, received_at AS ingested_at, value AS close,
    indicators, quality, provenance
FROM new_feed
"""

STREAM_DAILY_SUMMARIES = f"""
WITH {FEED}
SELECT asset_id, source_id, ts::DATE AS day, count(*) AS count, min(value) AS min,
    max(value) AS max,
    avg(value) AS average, arg_min(value, ts) AS first, arg_max(value, ts) AS last
FROM first_feed
WHERE value IS NOT NULL
GROUP BY ALL
"""

STREAM_RISK_SIGNAL = f"""
WITH {VALUES}, {FEED},
combined AS (
    SELECT asset_id, source_id, ts, epoch(ts) AS idx, value FROM closes
    UNION ALL
    SELECT asset_id, source_id, ts, epoch(ts), value FROM new_feed WHERE value IS NOT NULL
)
SELECT asset_id, source_id, coalesce(n, 0) AS value_count, volatility, last_return,
    coalesce(risk, 'unknown') AS risk
FROM (SELECT * FROM all_series UNION SELECT asset_id, source_id FROM new_feed)
LEFT JOIN ({signals("combined", "asset_id, source_id")}) USING (asset_id, source_id)
"""

STREAM_RISK_ALERTS = f"""
WITH {FEED},
arrivals AS (
    SELECT *, row_number() OVER (ORDER BY received_at, submission_id) AS turn
    FROM first_feed
    WHERE value IS NOT NULL
),
so_far AS (
    SELECT a.turn, b.ts, b.turn AS idx, b.value
    FROM arrivals a JOIN arrivals b USING (asset_id, source_id)
    WHERE b.turn <= a.turn
)
SELECT submission_id, asset_id, source_id, ts,
    lag(risk, 1, 'unknown') OVER (PARTITION BY asset_id, source_id ORDER BY turn) AS previous_risk,
    risk
FROM arrivals JOIN ({signals("so_far", "turn")}) USING (turn)
QUALIFY previous_risk <> risk
"""

STREAM_ASSET_AVAILABILITY = """
WITH records AS (
    SELECT asset_id, status, valid_from, symbol, reason, NULL::TIMESTAMP AS received_at,
        0 AS request_id
    FROM asset_records
    UNION ALL
    SELECT asset_id, 'inactive', valid_from, NULL, coalesce(reason, 'not available anymore'),
        received_at, request_id
    FROM deactivations
    WHERE valid_from IS NOT NULL
)
SELECT asset_id, status, valid_from, symbol, reason
FROM records
QUALIFY row_number() OVER (PARTITION BY asset_id
    ORDER BY valid_from DESC, status = 'active', received_at NULLS FIRST, request_id) = 1
"""

STREAM_UNLISTED_POINTS = f"""
WITH {FEED}, {PERIODS}
SELECT submission_id, f.asset_id, f.source_id, ts, coalesce(a.status, 'unknown') AS asset_state,
    s.record_id IS NOT NULL AS source_known, a.reason
FROM valid_feed f
LEFT JOIN asset_periods a ON a.asset_id = f.asset_id AND {is_valid_at("a", "ts")}
LEFT JOIN source_periods s ON s.source_id = f.source_id AND {is_valid_at("s", "ts")}
WHERE asset_state <> 'active' OR NOT source_known
"""

STREAM_FEED_SESSIONS = """
WITH submissions AS (
    SELECT *, received_at > lag(received_at) OVER (
        PARTITION BY source_id ORDER BY received_at) + INTERVAL 30 MINUTE AS starts_anew
    FROM (SELECT DISTINCT * FROM point_feed WHERE source_id IS NOT NULL)
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts_anew) OVER (PARTITION BY source_id ORDER BY received_at) AS run
    FROM submissions
)
SELECT source_id, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS submissions,
    count(*) FILTER (ts < received_at - INTERVAL 24 HOUR) AS late_submissions
FROM numbered
GROUP BY source_id, run
"""
