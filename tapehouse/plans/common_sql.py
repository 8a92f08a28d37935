"""Shared SQL fragments for the DuckDB reference queries. They favour readability over speed.

The queries expect a view for each exported table, named after the table.
"""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def number(value: str) -> str:
    """Build SQL that casts a finite JSON number or a boolean to DOUBLE; other values are null."""
    return f"""CASE
        WHEN json_type({value}) = 'BOOLEAN' THEN ({value})::BOOLEAN::DOUBLE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(try_cast(({value})::VARCHAR AS DOUBLE)) THEN ({value})::VARCHAR::DOUBLE
    END"""


def text(value: str) -> str:
    """Build SQL that extracts a JSON string as VARCHAR; other values are null."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_members(table: str, key: str, json_column: str) -> str:
    """Build a query that explodes a JSON object column into `(key, name, member, value)` rows.

    If an object has duplicate member names, the last occurrence is kept.
    """
    return f"""
    SELECT *, {number("member")} AS value
    FROM (
        SELECT t.{key}, e.key AS name, arg_max(coalesce(e.value, 'null'), e.id) AS member
        FROM {table} t, json_each(t.{json_column}) e
        GROUP BY ALL
    )"""


def risk_level(volatility: str = "volatility", last_return: str = "last_return") -> str:
    """Build SQL that classifies the risk level, or returns 'unknown' if volatility is null."""
    return f"""CASE
        WHEN {volatility} IS NULL THEN 'unknown'
        WHEN {volatility} >= 0.04 OR {last_return} <= -0.05 THEN 'high'
        WHEN {volatility} >= 0.02 OR {last_return} <= -0.025 THEN 'medium'
        ELSE 'low'
    END"""


def signals(table: str, keys: str) -> str:
    """Build a query for all signals per key, from `(keys, ts, idx, value)` rows without nulls."""
    return f"""
    SELECT *,
        {risk_level()} AS risk,
        CASE WHEN percent_change IS NULL THEN 'unknown' WHEN percent_change > 1 THEN 'up'
            WHEN percent_change < -1 THEN 'down' ELSE 'flat' END AS direction
    FROM (
        SELECT {keys}, count(*) AS n, min(value) AS min, max(value) AS max, avg(value) AS average,
            arg_min(value, ts) AS first, arg_max(value, ts) AS last,
            CASE WHEN n < 2 THEN NULL WHEN first = 0 THEN 0
                ELSE (last - first) / first * 100 END AS percent_change,
            if(n >= 2, regr_slope(value, idx), NULL) AS slope,
            if(n >= 2, regr_intercept(value, idx), NULL) AS intercept,
            intercept + slope * (max(idx) + 1) AS forecast,
            count(change) AS returns,
            if(n >= 3, coalesce(stddev_pop(change), 0), NULL) AS volatility,
            if(n >= 3, coalesce(arg_max(change, ts), 0), NULL) AS last_return
        FROM (
            SELECT *, (value - lag(value) OVER w) / nullif(lag(value) OVER w, 0) AS change
            FROM {table}
            WINDOW w AS (PARTITION BY {keys} ORDER BY ts)
        )
        GROUP BY {keys}
    )"""


def latest_records_as_of(
    cutoff: str = "'infinity'", stored_by: str = "'infinity'"
) -> str:
    """Build a query for each asset's latest record as of `cutoff`, ingested by `stored_by`."""
    return f"""
    SELECT * FROM asset_records
    WHERE valid_from <= {cutoff}::TIMESTAMP AND ingested_at <= {stored_by}::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY valid_from DESC, record_kind = 'version') = 1"""


def is_valid_at(table_alias: str, as_of: str) -> str:
    """Build a predicate for `asset_periods` or `source_periods` rows that are valid at `as_of`.

    A null `as_of` means no cutoff and matches only open-ended periods.
    """
    return f"""({as_of} IS NULL OR {table_alias}.valid_from <= {as_of})
        AND ({table_alias}.valid_to IS NULL OR {as_of} < {table_alias}.valid_to)"""


def record_id(table: str, *natural_key: str) -> str:
    """Build SQL that hashes the table name and natural key into the ID of a new record."""
    parts = ", ".join(
        f"strlen({part}::VARCHAR), {part}::VARCHAR" for part in natural_key
    )
    return f"sha256(concat_ws(':', '{table}', {parts}))[:32]"


def _any_null(columns: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns.split())


def _any_malformed_json(columns: str) -> str:
    return " OR ".join(
        f"{column} IS NOT NULL AND json_type(try_cast({column} AS JSON)) IS DISTINCT FROM 'OBJECT'"
        for column in columns.split()
    )


NATURAL_KEYS = {
    "data_sources": "source_id, valid_from",
    "asset_records": "asset_id, valid_from, record_kind",
    "observations": "asset_id, source_id, ts",
}

_METADATA_COLUMNS = "record_id ingested_at record_kind"

# Validation rules per warehouse table. Each predicate is true when a row violates the rule.
ROW_RULES = {
    "data_sources": {
        "missing_field": _any_null(
            f"{_METADATA_COLUMNS} status source_id valid_from name vendor_type attributes"
        ),
        "malformed_bag": _any_malformed_json("attributes"),
        "wrong_kind": "record_kind <> 'version'",
        "wrong_status": "status <> 'active'",
    },
    "asset_records": {
        "missing_field": f"""{_any_null(f"{_METADATA_COLUMNS} status asset_id valid_from")}
            OR record_kind = 'version' AND ({_any_null("symbol name asset_class region attributes")})
            OR record_kind = 'availability_marker' AND reason IS NULL""",
        "malformed_bag": _any_malformed_json("attributes"),
        "wrong_kind": "record_kind NOT IN ('version', 'availability_marker')",
        "wrong_status": """record_kind = 'version' AND status <> 'active'
            OR record_kind = 'availability_marker' AND status <> 'inactive'""",
    },
    "observations": {
        "missing_field": _any_null(
            f"{_METADATA_COLUMNS} asset_id source_id ts indicators quality provenance"
        ),
        "malformed_bag": _any_malformed_json("indicators quality provenance"),
        "wrong_kind": "record_kind <> 'observation'",
    },
}

PERIODS = """
asset_periods AS (
    SELECT *, lead(valid_from) OVER w AS valid_to, row_number() OVER w - 1 AS position
    FROM asset_records
    WINDOW w AS (PARTITION BY asset_id ORDER BY valid_from, record_kind <> 'version')
),
source_periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY source_id ORDER BY valid_from) AS valid_to
    FROM data_sources
)"""

VALUES = f"""
points AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, source_id ORDER BY ts) - 1 AS idx
    FROM observations
),
point_members AS (
    SELECT record_id, asset_id, source_id, ts, ingested_at, idx, name AS indicator, member, value
    FROM points JOIN ({json_members("observations", "record_id", "indicators")}) USING (record_id)
),
numbers AS (SELECT * FROM point_members WHERE value IS NOT NULL),
closes AS (SELECT * FROM numbers WHERE indicator = 'close'),
all_series AS (SELECT DISTINCT asset_id, source_id FROM observations)"""

CLOSE_SIGNALS = f"""{VALUES},
close_signals AS (
    SELECT * FROM all_series
    LEFT JOIN ({signals("closes", "asset_id, source_id")}) USING (asset_id, source_id)
)"""

RETURNS = f"""{VALUES},
point_returns AS (
    SELECT asset_id, source_id, ts, value, lag(ts) OVER w AS previous_ts,
        lag(value) OVER w AS previous_value,
        (value - previous_value) / previous_value AS simple_return
    FROM closes
    WINDOW w AS (PARTITION BY asset_id, source_id ORDER BY ts)
    QUALIFY previous_value <> 0
)"""

DAILY_RETURNS = f"""{VALUES},
daily_closes AS (
    SELECT asset_id, source_id, ts::DATE AS day, arg_max(value, ts) AS close
    FROM closes
    GROUP BY ALL
),
daily_returns AS (
    SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return
    FROM daily_closes
    WINDOW w AS (PARTITION BY asset_id, source_id ORDER BY day)
    QUALIFY abs(daily_return) < 0.5
)"""

FEED = f"""
checked_feed AS (
    SELECT DISTINCT * REPLACE (coalesce(quality, '{{}}') AS quality,
            coalesce(provenance, '{{}}') AS provenance),
        coalesce(asset_id IS NOT NULL AND source_id IS NOT NULL AND ts IS NOT NULL
            AND json_type(try_cast(indicators AS JSON)) = 'OBJECT'
            AND json_type(try_cast(coalesce(quality, '{{}}') AS JSON)) = 'OBJECT'
            AND json_type(try_cast(coalesce(provenance, '{{}}') AS JSON)) = 'OBJECT',
            false) AS is_valid
    FROM point_feed
),
valid_feed AS MATERIALIZED (SELECT * FROM checked_feed WHERE is_valid),
feed_members AS ({json_members("valid_feed", "submission_id", "indicators")}),
first_feed AS (
    SELECT f.*, m.value
    FROM valid_feed f
    LEFT JOIN feed_members m ON m.submission_id = f.submission_id AND m.name = 'close'
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, source_id, ts ORDER BY received_at, f.submission_id) = 1
),
new_feed AS (SELECT * FROM first_feed ANTI JOIN observations USING (asset_id, source_id, ts))"""
