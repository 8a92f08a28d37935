"""DuckDB reference queries for the jobs in `models` that can be expressed in SQL."""

from tapehouse.plans.common_sql import DAILY_RETURNS, VALUES
from tapehouse.plans.series_sql import SERIES_FORECAST

TRAIN_FORECAST_MODEL = f"""
SELECT * EXCLUDE (message)
FROM ({SERIES_FORECAST})
WHERE message IS NULL
ORDER BY training_rows DESC, asset_id, source_id
LIMIT 1
"""

FORECAST_BACKTEST = f"""
WITH {VALUES},
errors AS (
    SELECT asset_id, source_id,
        max(abs(value)) OVER (PARTITION BY asset_id, source_id) / 1e6 AS noise,
        value - regr_intercept(value, idx) OVER w - idx * regr_slope(value, idx) OVER w AS fitted,
        value - last_value(value) OVER w AS naive
    FROM closes
    WINDOW w AS (
        PARTITION BY asset_id,
        source_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 2
),
totals AS (
    SELECT asset_id, source_id, noise, count(*) AS forecasts, avg(abs(fitted)) AS a,
        sqrt(avg(fitted ** 2)) AS b, avg(abs(naive)) AS c, sqrt(avg(naive ** 2)) AS d
    FROM errors
    GROUP BY ALL
)
SELECT asset_id, source_id, forecasts, if(a < noise, 0, a) AS mae, if(b < noise, 0, b) AS rmse,
    if(c < noise, 0, c) AS naive_mae, if(d < noise, 0, d) AS naive_rmse
FROM totals
"""

ROBUST_FORECAST = f"""
WITH RECURSIVE {VALUES},
remaining AS (
    SELECT asset_id, source_id, idx, value, 0 AS pass, max(abs(value)) OVER s AS largest,
        max(idx) OVER s AS last_idx, count(*) OVER s AS n
    FROM closes
    WINDOW s AS (PARTITION BY asset_id, source_id)
    QUALIFY n >= 2
    UNION ALL
    SELECT asset_id, source_id, idx, value, pass + 1, largest, last_idx, n
    FROM (
        SELECT *,
            value - regr_intercept(value, idx) OVER f - idx * regr_slope(value, idx) OVER f AS miss
        FROM remaining
        WHERE pass < 10
        WINDOW f AS (PARTITION BY asset_id, source_id)
    )
    QUALIFY abs(miss) <= greatest(
        3 * sqrt(avg(miss ** 2) OVER (PARTITION BY asset_id, source_id)), largest / 1e6)
),
fits AS (
    SELECT asset_id, source_id, pass, n, last_idx, count(*) AS kept,
        regr_slope(value, idx) AS slope,
        regr_intercept(value, idx) AS intercept
    FROM remaining
    GROUP BY ALL
)
SELECT asset_id, source_id, pass AS rounds, kept AS kept_values, n - kept AS dropped_values,
    slope AS model_slope, intercept AS model_intercept,
    intercept + slope * (last_idx + 1) AS forecast_next_value
FROM fits
QUALIFY row_number() OVER (PARTITION BY asset_id, source_id ORDER BY kept, pass) = 1
"""

SMOOTHING_FORECAST = f"""
WITH {VALUES},
trials AS (
    SELECT asset_id, source_id, count(*) AS n, unnest(range(1, 11)) / 10 AS alpha,
        list({{'level': value, 'squares': 0::DOUBLE}} ORDER BY ts) AS steps
    FROM closes
    GROUP BY asset_id, source_id
    HAVING n >= 3
),
fits AS (
    SELECT asset_id, source_id, n, alpha,
        list_reduce(steps, lambda s, v: {{
            'level': s.level + alpha * (v.level - s.level),
            'squares': s.squares + (v.level - s.level) ** 2}}) AS fit
    FROM trials
),
best AS (
    SELECT * FROM fits
    QUALIFY fit.squares <= (1 + 1e-9) * min(fit.squares) OVER (PARTITION BY asset_id, source_id)
)
SELECT asset_id, source_id, n AS training_rows, alpha, fit.level AS forecast_next_value,
    sqrt(fit.squares / (n - 1)) AS training_rmse
FROM best
QUALIFY row_number() OVER (PARTITION BY asset_id, source_id ORDER BY alpha) = 1
"""

ALL_DAILY_RETURNS = f"""
WITH {DAILY_RETURNS}
SELECT asset_id, source_id, day, daily_return FROM daily_returns
"""

ALL_CORRELATED_PAIRS = f"""
WITH {DAILY_RETURNS},
counted AS (SELECT *, count(*) OVER (PARTITION BY asset_id, source_id) AS n FROM daily_returns)
SELECT a.asset_id AS asset_a, a.source_id AS source_a, b.asset_id AS asset_b,
    b.source_id AS source_b,
    count(*) AS common_days, corr(a.daily_return, b.daily_return) AS correlation
FROM counted a JOIN counted b USING (day)
WHERE [a.asset_id, a.source_id] < [b.asset_id, b.source_id]
GROUP BY ALL
HAVING common_days >= 60 AND 5 * common_days >= 4 * max(greatest(a.n, b.n))
    AND isfinite(correlation) AND correlation >= 0.9
"""
