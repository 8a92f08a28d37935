"""DuckDB reference queries for the jobs in `markets`."""

from tapehouse.plans.common_sql import (
    CLOSE_SIGNALS,
    DAILY_RETURNS,
    PERIODS,
    RETURNS,
    VALUES,
    is_valid_at,
    latest_records_as_of,
    risk_level,
    signals,
)

_BARS = f"""{VALUES},
bars AS (
    SELECT asset_id, source_id, ts, v
    FROM observations
    LEFT JOIN (SELECT record_id, map(list(indicator), list(value)) AS v FROM numbers GROUP BY ALL)
        USING (record_id)
)"""

RESAMPLE_WEEKLY_BARS = f"""
WITH {_BARS}
SELECT asset_id, source_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS points,
    arg_min(v['open'], ts) AS open, max(v['high']) AS high, min(v['low']) AS low,
    arg_max(v['close'], ts) AS close, sum(v['volume']) AS volume,
    sum(v['close'] * v['volume']) FILTER (v['volume'] > 0)
        / sum(v['volume']) FILTER (v['volume'] > 0 AND v['close'] IS NOT NULL) AS vwap
FROM bars
GROUP BY asset_id, source_id, week_start
HAVING close IS NOT NULL
"""

QUOTE_SPREADS = f"""
WITH {_BARS},
quotes AS (
    SELECT *, v['bid'] > v['ask'] AS crossed, (v['bid'] + v['ask']) / 2 AS mid,
        (v['ask'] - v['bid']) / mid * 10000 AS spread
    FROM bars
    WHERE v['bid'] > 0 AND v['ask'] > 0
)
SELECT asset_id, source_id, date_trunc('month', ts)::DATE AS month, count(*) AS quotes,
    count(*) FILTER (crossed) AS crossed_quotes, avg(mid) FILTER (NOT crossed) AS average_mid,
    avg(spread) FILTER (NOT crossed) AS average_spread_bps,
    max(spread) FILTER (NOT crossed) AS max_spread_bps
FROM quotes
GROUP BY ALL
"""

DAILY_TOP_MOVERS = f"""
WITH {DAILY_RETURNS}
SELECT day, side,
    (row_number() OVER (
        PARTITION BY day, side ORDER BY abs(daily_return) DESC, asset_id, source_id))::INT AS rank,
    asset_id, source_id, close, daily_return
FROM (SELECT *, if(daily_return > 0, 'gainer', 'loser') AS side FROM daily_returns)
WHERE daily_return <> 0
QUALIFY rank <= 10
"""

ASSET_CLASS_INDEX = f"""
WITH {DAILY_RETURNS}, {PERIODS},
asset_days AS (SELECT asset_id, day, avg(daily_return) AS change FROM daily_returns GROUP BY ALL),
class_days AS (
    SELECT asset_class, day, count(*) AS assets, avg(change) AS index_return
    FROM asset_days d
    JOIN asset_periods a ON a.asset_id = d.asset_id AND {is_valid_at("a", "day::TIMESTAMP")}
    WHERE record_kind = 'version'
    GROUP BY ALL
)
SELECT *,
    100 * product(1 + index_return) OVER (PARTITION BY asset_class ORDER BY day) AS index_level
FROM class_days
"""

MARKET_BETA = f"""
WITH {DAILY_RETURNS}
SELECT asset_id, source_id, count(*) AS days,
    if(count(DISTINCT market) > 1, regr_slope(daily_return, market), NULL) AS beta,
    avg(daily_return) - beta * avg(market) AS alpha,
    if(beta IS NOT NULL AND count(DISTINCT daily_return) > 1, corr(daily_return, market), NULL)
        AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY day) AS market FROM daily_returns)
GROUP BY asset_id, source_id
HAVING days >= 20
"""

MOVING_AVERAGES = f"""
WITH RECURSIVE {VALUES},
placed AS MATERIALIZED (
    SELECT asset_id, source_id, ts, value, row_number() OVER w AS place,
        if(place >= 5, avg(value) OVER (w ROWS 4 PRECEDING), NULL) AS sma_5,
        if(place >= 20, avg(value) OVER (w ROWS 19 PRECEDING), NULL) AS sma_20
    FROM closes
    WINDOW w AS (PARTITION BY asset_id, source_id ORDER BY ts)
),
smoothed AS (
    SELECT *, value AS ema_20 FROM placed WHERE place = 1
    UNION ALL
    SELECT p.*, s.ema_20 + 2 / 21 * (p.value - s.ema_20)
    FROM smoothed s
    JOIN placed p ON p.asset_id = s.asset_id AND p.source_id = s.source_id AND p.place = s.place + 1
)
SELECT * EXCLUDE (place) FROM smoothed
"""

ROLLING_RISK = f"""
WITH {VALUES},
changes AS (
    SELECT *, (value - lag(value) OVER w) / nullif(lag(value) OVER w, 0) AS change
    FROM closes
    WINDOW w AS (PARTITION BY asset_id, source_id ORDER BY ts)
)
SELECT asset_id, source_id, ts, count(change) OVER recent AS return_observations,
    coalesce(stddev_pop(change) OVER recent, 0) AS volatility,
    coalesce(last_value(change IGNORE NULLS) OVER recent, 0) AS last_return, {risk_level()} AS risk
FROM changes
WINDOW recent AS (PARTITION BY asset_id, source_id ORDER BY ts ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent >= 3
"""

RISKIEST_ASSETS = f"""
WITH {CLOSE_SIGNALS},
longest AS (
    SELECT * FROM close_signals WHERE n >= 3
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY n DESC, source_id) = 1
)
SELECT asset_class,
    (row_number() OVER (
        PARTITION BY asset_class ORDER BY round(volatility, 9) DESC, asset_id))::INT AS rank,
    asset_id, symbol, source_id, volatility
FROM longest JOIN ({latest_records_as_of()}) USING (asset_id)
WHERE record_kind = 'version'
QUALIFY rank <= 10
"""

RISK_BY_CLASS_REGION = f"""
WITH {CLOSE_SIGNALS},
counted AS (
    SELECT coalesce(risk, 'unknown') AS risk, unnest(['region', 'class', 'all']) AS level,
        unnest([asset_class, asset_class, '']) AS asset_class, unnest([region, '', '']) AS region
    FROM close_signals JOIN ({latest_records_as_of()}) USING (asset_id)
    WHERE record_kind = 'version'
)
SELECT level, asset_class, region, count(*) FILTER (risk = 'high') AS high,
    count(*) FILTER (risk = 'medium') AS medium, count(*) FILTER (risk = 'low') AS low,
    count(*) FILTER (risk = 'unknown') AS unknown
FROM counted
GROUP BY ALL
"""

MONTHLY_RATINGS = f"""
WITH {VALUES},
monthly AS (SELECT *, date_trunc('month', ts)::DATE AS month FROM closes)
SELECT asset_id, source_id, month, risk
FROM ({signals("monthly", "asset_id, source_id, month")})
WHERE n >= 3
"""

MONTHLY_RISK_TRANSITIONS = f"""
WITH ratings AS ({MONTHLY_RATINGS}),
moves AS (
    SELECT b.month, a.risk AS from_risk, b.risk AS to_risk, count(*) AS series
    FROM ratings a JOIN ratings b USING (asset_id, source_id)
    WHERE b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, series / sum(series) OVER (PARTITION BY month, from_risk) AS share FROM moves
"""

MAX_DRAWDOWN = f"""
WITH {VALUES},
falls AS (
    SELECT *, max(value) OVER (PARTITION BY asset_id, source_id ORDER BY ts) AS peak,
        (peak - value) / peak AS fall
    FROM closes
    WHERE value > 0
),
troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY asset_id, source_id ORDER BY fall DESC, ts) = 1
)
SELECT asset_id, source_id, t.fall AS max_drawdown,
    min(c.ts) FILTER (t.fall > 0 AND c.value = t.peak) AS peak_ts,
    if(t.fall > 0, t.ts, NULL) AS trough_ts,
    min(c.ts) FILTER (t.fall > 0 AND c.value >= t.peak AND c.ts > t.ts) AS recovery_ts
FROM troughs t JOIN closes c USING (asset_id, source_id)
GROUP BY ALL
"""

DAILY_PRICE_PANEL = f"""
WITH {DAILY_RETURNS}, {PERIODS},
prices AS (
    SELECT asset_id, day AS price_day, median(close) AS price, count(*) AS sources
    FROM daily_closes
    GROUP BY ALL
),
offers AS (SELECT *, price_day + unnest(range(8))::INT AS day FROM prices)
SELECT o.asset_id, day, price, currency, price_day, sources
FROM offers o
JOIN asset_periods p ON p.asset_id = o.asset_id AND {is_valid_at("p", "day::TIMESTAMP")}
WHERE record_kind = 'version' AND isodow(day) <= 5 AND day <= '2026-06-30'
QUALIFY price_day = max(price_day) OVER (PARTITION BY o.asset_id, day)
"""

RISK_SIGNAL_BACKTEST = f"""
WITH {RETURNS}
SELECT r.source_id, risk, count(*) AS ratings, count(*) FILTER (simple_return <= -0.025) AS falls,
    count(*) FILTER (simple_return <= -0.05) AS deep_falls, falls / ratings AS fall_share
FROM ({ROLLING_RISK}) r
JOIN point_returns n
    ON n.asset_id = r.asset_id AND n.source_id = r.source_id AND n.previous_ts = r.ts
GROUP BY r.source_id, risk
"""
