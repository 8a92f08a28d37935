"""DuckDB reference queries for the jobs in `audits`."""

from tapehouse.plans.common_sql import (
    DAILY_RETURNS,
    FEED,
    NATURAL_KEYS,
    RETURNS,
    ROW_RULES,
    VALUES,
    json_members,
    latest_records_as_of,
    strip_whitespace,
    text,
)

INDICATOR_SCHEMA_PROFILE = f"""
WITH {VALUES}
SELECT source_id, indicator,
    CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
        WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(member)) END AS json_type,
    count(*) AS points, count(DISTINCT asset_id) AS assets, min(ts) AS first_ts, max(ts) AS last_ts
FROM point_members
GROUP BY ALL
"""

PROVENANCE_SUMMARY = f"""
WITH origins AS ({json_members("observations", "record_id", "provenance")}),
flags AS ({json_members("observations", "record_id", "quality")})
SELECT source_id, coalesce({text("d.member")}, {text("p.member")}, '') AS origin,
    count(*) AS points, count(DISTINCT asset_id) AS assets,
    count(*) FILTER (json_type(f.member) <> 'NULL') AS flagged_points,
    min(ts) AS first_ts, max(ts) AS last_ts, max(ingested_at) AS last_ingested_at
FROM observations o
LEFT JOIN origins d ON d.record_id = o.record_id AND d.name = 'dataset'
LEFT JOIN origins p ON p.record_id = o.record_id AND p.name = 'provider'
LEFT JOIN flags f ON f.record_id = o.record_id AND f.name = 'flag'
GROUP BY ALL
"""

LOAD_LATENESS = """
WITH delays AS (
    SELECT source_id, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay,
        min(ingested_at) OVER (PARTITION BY asset_id, source_id ORDER BY ts DESC) < ingested_at
            AS overtaken
    FROM observations
)
SELECT source_id, count(*) AS points, count(*) FILTER (delay > 86400) AS late_points,
    count(*) FILTER (overtaken) AS out_of_order_points,
    list_sort(list(delay))[(points + 1) // 2] AS median_delay,
    list_sort(list(delay))[(99 * points + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY source_id
"""

EXACT_SOURCE_COVERAGE = """
SELECT ['source_month', 'source', 'month', 'all'][grouping(s, m) + 1] AS level,
    coalesce(s, '') AS source_id, coalesce(m, '') AS month, count(*) AS points,
    count(DISTINCT asset_id) AS assets
FROM (SELECT source_id AS s, strftime(ts, '%Y-%m') AS m, asset_id FROM observations)
GROUP BY CUBE (s, m)
"""

ARCHIVE_OBSERVATIONS_BY_MONTH = """
SELECT date_trunc('month', ts)::DATE AS month, source_id, count(*) AS points,
    count(DISTINCT asset_id) AS assets, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(strlen(indicators) + strlen(quality) + strlen(provenance))::BIGINT AS bag_bytes
FROM observations
GROUP BY ALL
"""

PRICE_SANITY_CHECKS = f"""
WITH {VALUES},
bars AS (
    SELECT record_id, asset_id, source_id, ts,
        bool_or(is_price AND value IS NULL) AS non_numeric,
        bool_or(is_price AND value <= 0) AS non_positive,
        map(list(indicator), list(value)) AS v
    FROM (
        SELECT *, indicator IN ('open', 'high', 'low', 'close', 'quoted_price', 'bid', 'ask')
            AS is_price
        FROM point_members
    )
    GROUP BY ALL
),
checks AS (
    SELECT record_id,
        unnest([
            if(non_numeric, 'non_numeric_price', NULL),
            if(non_positive, 'non_positive_price', NULL),
            if(v['low'] > v['high'], 'low_above_high', NULL),
            if(v['low'] <= v['high'] AND (v['open'] NOT BETWEEN v['low'] AND v['high']
                OR v['close'] NOT BETWEEN v['low'] AND v['high']), 'outside_range', NULL),
            if(v['bid'] > v['ask'], 'crossed_quote', NULL),
            if(v['volume'] < 0, 'negative_volume', NULL)
        ]) AS rule,
        asset_id, source_id, ts
    FROM bars
)
SELECT * FROM checks WHERE rule IS NOT NULL
"""

SERIES_GAPS = """
WITH pairs AS (
    SELECT asset_id, source_id,
        lag(day) OVER (PARTITION BY asset_id, source_id ORDER BY day) AS day_before,
        day AS day_after
    FROM (SELECT DISTINCT asset_id, source_id, ts::DATE AS day FROM observations)
),
skipped AS (SELECT *, unnest(range(day_before + 1, day_after, INTERVAL 1 DAY)) AS day FROM pairs)
SELECT asset_id, source_id, day_before, day_after, count(*)::INT AS missing_weekdays
FROM skipped
WHERE isodow(day) <= 5
GROUP BY ALL
"""

BACKFILL_REQUESTS = f"""
WITH bars AS (
    SELECT asset_id, ts, {text("member")} AS symbol
    FROM observations o
    LEFT JOIN ({json_members("observations", "record_id", "provenance")}) m
        ON m.record_id = o.record_id AND m.name = 'symbol'
    WHERE source_id = 'dailybars-public' AND ts < '2026-07-01'
),
downloaded AS (
    SELECT asset_id, min(ts)::DATE AS first_day, arg_max_null(symbol, ts) AS symbol
    FROM bars
    GROUP BY asset_id
    UNION ALL
    SELECT asset_id, DATE '2026-01-01', NULL
    FROM ({latest_records_as_of("'2026-07-01'")}) ANTI JOIN bars USING (asset_id)
    WHERE (attributes ->> 'provider') = 'dailybars'
),
days AS (
    SELECT asset_id, day, (asset_id, day) IN (SELECT (asset_id, ts::DATE) FROM bars) AS is_covered,
        count(*) FILTER (isodow(day) <= 5) OVER (PARTITION BY asset_id ORDER BY day DESC) AS age
    FROM (
        SELECT asset_id, unnest(range(first_day, DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS day
        FROM downloaded
    )
),
missing AS (
    SELECT asset_id, min(day) AS first_missing, count(*) AS missing_weekdays,
        count(*) FILTER (age > 5000) AS unreachable_weekdays
    FROM days
    WHERE isodow(day) <= 5 AND NOT is_covered
    GROUP BY asset_id
)
SELECT asset_id, lower({strip_whitespace("coalesce(d.symbol, r.symbol)")}) AS symbol,
    least(count(*) FILTER (day >= first_missing AND isodow(day) <= 5), 5000)::INT AS row_limit,
    max(day) FILTER (is_covered AND day < first_missing) AS complete_until, missing_weekdays,
    unreachable_weekdays
FROM missing
JOIN days USING (asset_id)
JOIN downloaded d USING (asset_id)
JOIN ({latest_records_as_of("'2026-07-01'")}) r USING (asset_id)
WHERE record_kind = 'version'
GROUP BY ALL
"""

STALE_PRICE_RUNS = f"""
WITH {DAILY_RETURNS},
islands AS (
    SELECT *, max(day) OVER (PARTITION BY asset_id, source_id) AS final_day,
        row_number() OVER (PARTITION BY asset_id, source_id ORDER BY day)
            - row_number() OVER (PARTITION BY asset_id, source_id, close ORDER BY day) AS island
    FROM daily_closes
)
SELECT asset_id, source_id, close, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
    bool_or(day = final_day) AS is_ongoing
FROM islands
GROUP BY asset_id, source_id, close, island
HAVING days >= 3
"""

PRICE_SCALE_ERRORS = f"""
WITH {VALUES},
neighbours AS (
    SELECT asset_id, source_id, ts, value, lag(value) OVER w AS earlier, lead(value) OVER w AS later
    FROM closes
    WHERE value > 0
    WINDOW w AS (PARTITION BY asset_id, source_id ORDER BY ts)
)
SELECT asset_id, source_id, ts, value, digits::INT AS digits_off,
    value / pow(10, digits) AS corrected_value
FROM (SELECT *, unnest(range(-15, 16)) AS digits FROM neighbours)
WHERE digits <> 0 AND abs(corrected_value / earlier - 1) <= 0.25
    AND abs(corrected_value / later - 1) <= 0.25
"""

RETURN_OUTLIERS = f"""
WITH {RETURNS},
centered AS (
    SELECT *, simple_return - median(simple_return) OVER (PARTITION BY asset_id, source_id) AS gap
    FROM point_returns
),
scaled AS (
    SELECT *, median(abs(gap)) OVER s AS mad, count(*) OVER s AS n
    FROM centered
    WINDOW s AS (PARTITION BY asset_id, source_id)
)
SELECT asset_id, source_id, ts, value, simple_return, gap / (1.4826 * mad) AS score
FROM scaled
WHERE n >= 20 AND mad >= 1e-12 AND abs(score) > 6
"""

SOURCE_RECONCILIATION = f"""
WITH {DAILY_RETURNS}
SELECT asset_id, day, source_id, close, count(*) OVER d AS sources,
    median(close) OVER d AS consensus,
    (close - consensus) / nullif(abs(consensus), 0) AS deviation
FROM daily_closes
WINDOW d AS (PARTITION BY asset_id, day)
QUALIFY sources >= 2
"""

RESTATED_SUMMARIES = f"""
WITH {VALUES}
SELECT asset_id, source_id, count(*) FILTER (known) AS count_then, count(*) AS count_now,
    avg(value) FILTER (known) AS average_then, avg(value) AS average_now,
    arg_max(value, ts) FILTER (known) AS last_then, arg_max(value, ts) AS last_now
FROM (SELECT *, ingested_at <= TIMESTAMP '2026-04-01' AS known FROM closes)
WHERE ts <= TIMESTAMP '2026-04-01'
GROUP BY asset_id, source_id
HAVING count_now > count_then
"""

DROPPED_CORRECTIONS = f"""
WITH {VALUES}, {FEED},
kept AS (
    SELECT asset_id, source_id, ts, indicator AS name, value FROM point_members
    UNION ALL
    SELECT asset_id, source_id, ts, name, m.value
    FROM new_feed JOIN feed_members m USING (submission_id)
),
compared AS (
    SELECT submission_id, name AS indicator, k.value AS kept_value, m.value AS dropped_value
    FROM (SELECT * FROM valid_feed JOIN kept USING (asset_id, source_id, ts)) k
    FULL JOIN feed_members m USING (submission_id, name)
)
SELECT submission_id, indicator, asset_id, source_id, ts, kept_value, dropped_value,
    o.record_id IS NOT NULL AS kept_is_stored
FROM compared
JOIN valid_feed USING (submission_id)
LEFT JOIN observations o USING (asset_id, source_id, ts)
WHERE kept_value IS DISTINCT FROM dropped_value
"""


def _build_integrity_query(table: str) -> str:
    natural_key = NATURAL_KEYS[table]
    rules = ROW_RULES[table]
    violation_flags = ", ".join(
        f"({predicate}) IS TRUE AS {rule}" for rule, predicate in rules.items()
    )
    return f"""
    SELECT '{table}' AS table_name, rule, count(*) AS checked_rows,
        count(*) FILTER (is_broken) AS violations,
        min(if(rule = 'repeated_record_id', coalesce(record_id, ''), key)) FILTER (is_broken)
            AS example
    FROM (
        UNPIVOT (
            SELECT record_id, concat_ws(' ', {natural_key}) AS key,
                {violation_flags},
                row_number() OVER (PARTITION BY {natural_key}) > 1 AS repeated_identity,
                row_number() OVER (PARTITION BY record_id) > 1 AS repeated_record_id
            FROM {table}
        ) ON COLUMNS(* EXCLUDE (record_id, key)) INTO NAME rule VALUE is_broken
    )
    GROUP BY rule"""


WAREHOUSE_INTEGRITY = " UNION ALL ".join(map(_build_integrity_query, NATURAL_KEYS))
