"""DuckDB reference queries for the jobs in `catalogs`."""

from tapehouse.plans.common_sql import (
    PERIODS,
    is_valid_at,
    json_members,
    latest_records_as_of,
    strip_whitespace,
    text,
)

ASSETS_AS_OF = f"""
SELECT asset_id, record_id, symbol, name, asset_class, region, currency, description, attributes,
    valid_from
FROM ({latest_records_as_of("'2026-04-01'")})
WHERE record_kind = 'version'
"""

ASSET_CATALOG_PAGES = f"""
SELECT asset_id, row_number() OVER (ORDER BY valid_from DESC, asset_id) - 1 AS list_offset,
    list_offset // 100 AS page, record_id, symbol, name, asset_class, valid_from
FROM ({latest_records_as_of()})
WHERE record_kind = 'version'
"""

SOURCES_AS_OF = f"""
WITH {PERIODS}
SELECT source_id, row_number() OVER (ORDER BY valid_from DESC, source_id) - 1 AS list_offset,
    record_id, name, vendor_type, api_url, license, attributes, valid_from
FROM source_periods s
WHERE {is_valid_at("s", "TIMESTAMP '2026-04-01'")}
QUALIFY list_offset < 100
"""

LOOKUP_ASSETS = f"""
WITH {PERIODS}
SELECT DISTINCT lookup_id, entity_id AS asset_id, record_id IS NOT NULL AS found, record_id, symbol,
    name, asset_class, region, currency, valid_from
FROM catalog_lookups
LEFT JOIN asset_periods a
    ON a.asset_id = entity_id AND a.record_kind = 'version' AND {is_valid_at("a", "as_of")}
WHERE entity = 'asset'
"""

LOOKUP_SOURCES = f"""
WITH {PERIODS}
SELECT DISTINCT lookup_id, entity_id AS source_id, record_id IS NOT NULL AS found, record_id, name,
    vendor_type, api_url, license, valid_from
FROM catalog_lookups
LEFT JOIN source_periods s ON s.source_id = entity_id AND {is_valid_at("s", "as_of")}
WHERE entity = 'source'
"""

ASSET_HISTORY = f"""
WITH {PERIODS}
SELECT record_id, asset_id, position, record_kind, status, symbol, name, reason, valid_from,
    valid_to
FROM asset_periods
"""

ASSET_VERSION_CHANGES = """
WITH fields AS (
    SELECT asset_id, valid_from,
        unnest(['symbol', 'name', 'asset_class', 'region', 'currency', 'description']) AS field,
        unnest([symbol, name, asset_class, region, currency, description]) AS new_value
    FROM asset_records
    WHERE record_kind = 'version'
)
SELECT asset_id, valid_from, field, lag(valid_from) OVER w AS previous_valid_from,
    lag(new_value) OVER w AS old_value, new_value
FROM fields
WINDOW w AS (PARTITION BY asset_id, field ORDER BY valid_from)
QUALIFY previous_valid_from IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

_SNAPSHOT_DIFF_TEMPLATE = """
SELECT n.asset_id,
    CASE
        WHEN n.record_kind <> 'version' THEN if(o.record_id IS NULL, NULL, 'removed')
        WHEN o.record_id IS NULL THEN 'added'
        WHEN [o.symbol, o.name, o.asset_class, o.region, o.currency, o.description] IS DISTINCT FROM
            [n.symbol, n.name, n.asset_class, n.region, n.currency, n.description] THEN 'changed'
    END AS change,
    o.record_id AS old_record_id,
    if(n.record_kind = 'version', n.record_id, NULL) AS new_record_id,
    if(n.record_kind = 'version', NULL, n.reason) AS reason
FROM ({new}) n
LEFT JOIN ({old}) o ON o.asset_id = n.asset_id AND o.record_kind = 'version'
WHERE change IS NOT NULL
"""

CATALOG_SNAPSHOT_DIFF = _SNAPSHOT_DIFF_TEMPLATE.format(
    old=latest_records_as_of("'2026-01-01'"), new=latest_records_as_of("'2026-07-01'")
)

RESTATED_ASSETS = _SNAPSHOT_DIFF_TEMPLATE.format(
    old=latest_records_as_of("'2026-04-01'", stored_by="'2026-04-01'"),
    new=latest_records_as_of("'2026-04-01'"),
)

ACTIVE_ASSETS_DAILY = f"""
WITH {PERIODS}
SELECT midnight::DATE AS day, asset_class, region, count(*) AS active_assets
FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) days(midnight)
JOIN asset_periods a ON {is_valid_at("a", "midnight")}
WHERE record_kind = 'version'
GROUP BY ALL
"""

ASSET_AVAILABILITY_SPELLS = f"""
WITH {PERIODS},
markers AS (SELECT * FROM asset_periods WHERE record_kind <> 'version')
SELECT v.asset_id, min(v.valid_from) AS available_from, m.valid_from AS available_until,
    count(*) AS versions, m.reason
FROM asset_periods v
ASOF LEFT JOIN markers m ON m.asset_id = v.asset_id AND v.position < m.position
WHERE v.record_kind = 'version'
GROUP BY ALL
"""

SYMBOL_CONFLICTS = f"""
WITH {PERIODS},
versions AS (
    SELECT *, upper({strip_whitespace("symbol")}) AS symbol_key
    FROM asset_periods
    WHERE record_kind = 'version'
)
SELECT a.record_id AS record_a, b.record_id AS record_b, a.symbol_key, a.asset_id AS asset_a,
    b.asset_id AS asset_b, greatest(a.valid_from, b.valid_from) AS overlap_from,
    least(a.valid_to, b.valid_to) AS overlap_until
FROM versions a
JOIN versions b ON a.symbol_key = b.symbol_key AND a.asset_id < b.asset_id
WHERE overlap_until IS NULL OR overlap_from < overlap_until
"""

INSTRUMENT_GROUPS = f"""
WITH RECURSIVE codes AS (
    SELECT DISTINCT asset_id, {text("member")} AS code
    FROM asset_records
    JOIN ({json_members("asset_records", "record_id", "attributes")}) m USING (record_id)
    WHERE record_kind = 'version' AND m.name = 'security_code' AND code <> ''
),
reached(asset_id, other) AS (
    SELECT DISTINCT asset_id, asset_id FROM asset_records
    UNION
    SELECT r.asset_id, b.asset_id
    FROM reached r JOIN codes a ON a.asset_id = r.other JOIN codes b USING (code)
)
SELECT asset_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

OBSERVATIONS_POINT_IN_TIME = f"""
WITH {PERIODS}
SELECT o.record_id, o.asset_id, o.source_id, ts,
    CASE
        WHEN a.record_kind = 'version' THEN 'active'
        WHEN a.record_kind IS NOT NULL THEN 'inactive'
        WHEN o.asset_id IN (SELECT asset_id FROM asset_records) THEN 'not_yet_valid'
        ELSE 'unknown'
    END AS asset_state,
    symbol, asset_class, region, currency, s.name AS source_name, s.license AS source_license
FROM observations o
LEFT JOIN asset_periods a ON a.asset_id = o.asset_id AND {is_valid_at("a", "ts")}
LEFT JOIN source_periods s ON s.source_id = o.source_id AND {is_valid_at("s", "ts")}
"""

ASSET_COVERAGE = f"""
WITH assets AS (SELECT asset_id FROM asset_records UNION SELECT asset_id FROM observations)
SELECT asset_id,
    CASE WHEN r.record_kind = 'version' THEN 'active'
        WHEN r.record_kind IS NULL THEN 'unknown' ELSE 'inactive' END AS state,
    count(ts) AS points, count(DISTINCT source_id) AS sources, max(ts) AS last_ts,
    CASE WHEN last_ts IS NULL THEN 'none'
        WHEN last_ts < TIMESTAMP '2026-06-24' THEN 'stale' ELSE 'current' END AS coverage
FROM assets
LEFT JOIN ({latest_records_as_of("'2026-07-01'")}) r USING (asset_id)
LEFT JOIN (SELECT * FROM observations WHERE ts <= TIMESTAMP '2026-07-01') USING (asset_id)
GROUP BY asset_id, state
"""
