"""DuckDB reference queries for the jobs in `loads`.

Columns that hold submitted JSON match the job output in value, but may be formatted differently.
"""

from tapehouse.plans.common_sql import (
    FEED,
    NATURAL_KEYS,
    ROW_RULES,
    number,
    record_id,
    signals,
    strip_whitespace,
    text,
)

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
)
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def _extract_json_field(name: str) -> str:
    return f"json_extract(record, '$.{name}')"


def _time(value: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text(value)}, '{_TIMESTAMP_PATTERN}')
            THEN try_cast(regexp_replace({text(value)}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - coalesce(try_cast(nullif(ltrim(
                    regexp_extract({text(value)}, '[+-]\d\d:\d\d$'), '+'), '') || ':00'
                    AS INTERVAL), INTERVAL 0 SECOND)
        WHEN json_type({value}) <> 'BOOLEAN' AND {number(value)} BETWEEN 0 AND 2e10
            AND {number(value)} % 1 = 0 THEN make_timestamp(({number(value)})::BIGINT * 1000000)
    END"""


_ELEMENTS = f"""
bodies AS MATERIALIZED (
    SELECT payload_id, received_at,
        if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS document
    FROM payloads
),
sections AS MATERIALIZED (
    SELECT payload_id, received_at, section, json_extract(document, '$.' || section) AS content
    FROM (SELECT *, unnest(['sources', 'assets', 'time_series']) AS section FROM bodies)
),
listed AS MATERIALIZED (
    SELECT payload_id, received_at, section, unnest(json_extract(content, '$[*]')) AS record,
        unnest(range(json_array_length(content)::BIGINT))::INT AS position
    FROM sections
    WHERE json_type(content) = 'ARRAY'
),
elements AS MATERIALIZED (
    SELECT * EXCLUDE (stamp), {text(_extract_json_field("asset_id"))} AS asset_id,
        {text(_extract_json_field("source_id"))} AS source_id, {_time("stamp")} AS record_time
    FROM (
        SELECT *,
            if(section = 'time_series', {_extract_json_field("timestamp")}, {_extract_json_field("valid_from")}) AS stamp
        FROM listed
    )
)"""

_VIOLATIONS = f"""{_ELEMENTS},
rules(section, fields, kind, need) AS (VALUES
    ('sources', ['source_id', 'name'], 'VARCHAR', 'required'),
    ('sources', ['vendor_type'], 'VARCHAR', 'optional'),
    ('sources', ['api_url', 'license'], 'VARCHAR', 'nullable'),
    ('sources', ['attributes'], 'OBJECT', 'optional'),
    ('sources', ['valid_from'], 'TIME', 'nullable'),
    ('assets', ['asset_id', 'symbol', 'name', 'class', 'region'], 'VARCHAR', 'required'),
    ('assets', ['currency', 'description'], 'VARCHAR', 'nullable'),
    ('assets', ['attributes'], 'OBJECT', 'optional'),
    ('assets', ['valid_from'], 'TIME', 'nullable'),
    ('time_series', ['asset_id', 'source_id'], 'VARCHAR', 'required'),
    ('time_series', ['timestamp'], 'TIME', 'required'),
    ('time_series', ['indicators'], 'OBJECT', 'required'),
    ('time_series', ['quality', 'provenance'], 'OBJECT', 'optional')
),
given AS (
    SELECT *, coalesce(json_extract(record, '$.' || field),
        if(field = 'class', {_extract_json_field("asset_class")}, NULL)) AS member
    FROM elements
    JOIN (SELECT section, unnest(fields) AS field, kind, need FROM rules) USING (section)
    WHERE json_type(record) = 'OBJECT'
),
violations(payload_id, section, position, field, problem) AS (
    SELECT payload_id, 'body', -1, '', 'invalid' FROM bodies WHERE document IS NULL
    UNION ALL
    SELECT payload_id, section, -1, '', 'invalid' FROM sections WHERE json_type(content) <> 'ARRAY'
    UNION ALL
    SELECT payload_id, section, position, '', 'invalid' FROM elements
    WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT payload_id, section, position, field, if(member IS NULL, 'missing', 'invalid') FROM given
    WHERE CASE
        WHEN member IS NULL THEN need = 'required'
        WHEN json_type(member) = 'NULL' THEN need <> 'nullable'
        WHEN kind = 'TIME' THEN record_time IS NULL
        ELSE json_type(member) <> kind
    END
)"""

PAYLOAD_RECORDS = f"""{_VIOLATIONS},
identified AS (
    SELECT * REPLACE (if(section = 'sources', NULL, asset_id) AS asset_id,
        if(section = 'assets', NULL, source_id) AS source_id)
    FROM elements ANTI JOIN violations USING (payload_id)
),
submitted AS (
    SELECT * REPLACE (coalesce(record_time, received_at + to_microseconds(row_number() OVER (
        PARTITION BY payload_id, section, asset_id, source_id, record_time ORDER BY position) - 1))
        AS record_time)
    FROM identified
),
stored(section, asset_id, source_id, record_time) AS (
    SELECT 'sources', NULL::VARCHAR, source_id, valid_from FROM data_sources
    UNION ALL
    SELECT 'assets', asset_id, NULL, valid_from FROM asset_records WHERE record_kind = 'version'
    UNION ALL
    SELECT 'time_series', asset_id, source_id, ts FROM observations
),
new_records AS (
    SELECT * FROM submitted n
    WHERE NOT EXISTS (
        SELECT 1 FROM stored s
        WHERE s.section = n.section AND s.record_time = n.record_time
            AND s.asset_id IS NOT DISTINCT FROM n.asset_id
            AND s.source_id IS NOT DISTINCT FROM n.source_id)
    QUALIFY row_number() OVER (PARTITION BY section, asset_id, source_id, record_time
        ORDER BY received_at, payload_id, position) = 1
)"""


def _split_csv_line(line: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line}, ',("[^"]*"|[^,]*)', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\\1'))"""


def _parse_double(field: str) -> str:
    return f"""if(regexp_full_match({field}, '{_NUMBER_PATTERN}')
        AND isfinite(try_cast({field} AS DOUBLE)), try_cast({field} AS DOUBLE), NULL)"""


_DOWNLOADS = f"""
downloads AS (
    SELECT * REPLACE (
        coalesce(nullif(asset_id, ''), 'asset-' || replace(provider_symbol, '.', '-')) AS asset_id,
        coalesce(row_limit, 100) AS row_limit)
    FROM (SELECT *, lower({strip_whitespace("symbol")}) AS provider_symbol FROM bar_downloads)
)"""

_LINES = rf"""{_DOWNLOADS},
files AS MATERIALIZED (
    SELECT download_id, row_limit, {_split_csv_line("texts[1]")} AS head,
        list_filter(texts[2:], lambda line: line <> '') AS body
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM downloads)
),
split_lines AS MATERIALIZED (
    SELECT *, {_split_csv_line("line")} AS fields
    FROM (
        SELECT download_id, row_limit, head, unnest(body) AS line,
            generate_subscripts(body, 1)::INT AS line_number
        FROM files
    )
),
named_lines AS (
    SELECT download_id, row_limit, line_number, fields[list_position(head, 'Date')] AS date_text,
        fields[list_position(head, 'Open')] AS open_text,
        fields[list_position(head, 'High')] AS high_text,
        fields[list_position(head, 'Low')] AS low_text,
        fields[list_position(head, 'Close')] AS close_text,
        fields[list_position(head, 'Volume')] AS volume_text,
        coalesce(date_text <> '' AND close_text <> '', false) AS complete
    FROM split_lines
),
lines AS (
    SELECT * EXCLUDE (row_limit),
        complete AND row_limit BETWEEN 1 AND 5000 AND row_number() OVER (
            PARTITION BY download_id, complete ORDER BY line_number DESC) <= row_limit AS kept
    FROM named_lines
)"""

BARS = rf"""{_LINES},
parsed AS (
    SELECT download_id, line_number,
        if(regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d'),
            try_cast(date_text AS TIMESTAMP), NULL) AS ts,
        {_parse_double("open_text")} AS open, {_parse_double("high_text")} AS high,
        {_parse_double("low_text")} AS low, {_parse_double("close_text")} AS close,
        try_cast(trunc({_parse_double("volume_text")}) AS BIGINT) AS volume,
        CASE WHEN ts IS NULL THEN 'Date' WHEN open IS NULL THEN 'Open' WHEN high IS NULL THEN 'High'
            WHEN low IS NULL THEN 'Low' WHEN close IS NULL THEN 'Close'
            WHEN volume IS NULL THEN 'Volume' END AS fault
    FROM lines
    WHERE kept
),
verdicts AS (
    SELECT download_id, count(*) AS kept, min(line_number) FILTER (fault IS NOT NULL) AS bad_line,
        arg_min(fault, line_number) AS bad_field
    FROM parsed
    GROUP BY ALL
),
checked AS (
    SELECT * REPLACE (coalesce(kept, 0) AS kept),
        CASE WHEN row_limit NOT BETWEEN 1 AND 5000 THEN 'bad_limit'
            WHEN csv_text IS NULL THEN 'no_file'
            WHEN bad_line IS NOT NULL THEN 'bad_value' ELSE 'loaded' END AS status
    FROM downloads LEFT JOIN verdicts USING (download_id)
),
succeeded AS (SELECT * FROM checked WHERE status = 'loaded'),
first_bars AS (
    SELECT asset_id, ts, 'dailybars-public' AS source_id, download_id, provider_symbol, open, high,
        low, close, volume
    FROM succeeded JOIN parsed USING (download_id)
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, ts ORDER BY fetched_at, download_id, line_number) = 1
),
new_bars AS (SELECT * FROM first_bars ANTI JOIN observations USING (asset_id, source_id, ts))"""

READ_PAYLOAD_RECORDS = f"""
WITH {_ELEMENTS}
SELECT payload_id, section, position, asset_id, source_id, record_time,
    if(json_type(record) = 'OBJECT', list_unique(json_keys(record)), NULL)::INT AS field_count,
    record::VARCHAR AS record
FROM elements
"""

VALIDATE_PAYLOADS = f"""
WITH {_VIOLATIONS}
SELECT * FROM violations
"""

INGEST_PAYLOADS = f"""
WITH {PAYLOAD_RECORDS}
SELECT payload_id, payload_id NOT IN (SELECT payload_id FROM violations) AS accepted,
    count(*) FILTER (section = 'sources') AS sources,
    count(*) FILTER (section = 'assets') AS assets,
    count(*) FILTER (section = 'time_series') AS time_series,
    count(n.record) FILTER (section = 'sources') AS new_sources,
    count(n.record) FILTER (section = 'assets') AS new_assets,
    count(n.record) FILTER (section = 'time_series') AS new_points
FROM payloads
LEFT JOIN submitted USING (payload_id)
LEFT JOIN new_records n USING (payload_id, section, position)
GROUP BY payload_id
"""

APPEND_SOURCE_VERSIONS = f"""
WITH {PAYLOAD_RECORDS}
SELECT source_id, valid_from, name, vendor_type, api_url, license, attributes, ingested_at, status,
    record_kind, record_id, NULL::BIGINT AS payload_id
FROM data_sources
UNION ALL
SELECT source_id, record_time, {text(_extract_json_field("name"))},
    coalesce({text(_extract_json_field("vendor_type"))}, 'sample'), {text(_extract_json_field("api_url"))},
    {text(_extract_json_field("license"))}, coalesce({_extract_json_field("attributes")}::VARCHAR, '{{}}'), received_at,
    'active', 'version', {record_id("data_sources", "source_id", "record_time")}, payload_id
FROM new_records
WHERE section = 'sources'
"""

APPEND_ASSET_VERSIONS = f"""
WITH {PAYLOAD_RECORDS}
SELECT asset_id, valid_from, record_kind, symbol, name, asset_class, region, currency, description,
    attributes, ingested_at, status, record_id, NULL::BIGINT AS payload_id
FROM asset_records
UNION ALL
SELECT asset_id, record_time, 'version', {text(_extract_json_field("symbol"))}, {text(_extract_json_field("name"))},
    coalesce({text(_extract_json_field("class"))}, {text(_extract_json_field("asset_class"))}), {text(_extract_json_field("region"))},
    {text(_extract_json_field("currency"))}, {text(_extract_json_field("description"))},
    coalesce({_extract_json_field("attributes")}::VARCHAR, '{{}}'), received_at, 'active',
    {record_id("asset_records", "asset_id", "record_time", "'version'")}, payload_id
FROM new_records
WHERE section = 'assets'
"""

APPEND_PAYLOAD_POINTS = f"""
WITH {PAYLOAD_RECORDS}
SELECT asset_id, source_id, record_time AS ts, payload_id, position, received_at AS ingested_at,
    {_extract_json_field("indicators")}::VARCHAR AS indicators,
    coalesce({_extract_json_field("quality")}::VARCHAR, '{{}}') AS quality,
    coalesce({_extract_json_field("provenance")}::VARCHAR, '{{}}') AS provenance,
    list_unique(json_keys({_extract_json_field("indicators")}))::INT AS indicator_count,
    {number(_extract_json_field("indicators.close"))} AS close
FROM new_records
WHERE section = 'time_series'
"""

APPEND_OBSERVATIONS = f"""
WITH {FEED}
SELECT f.submission_id,
    CASE WHEN o.record_id IS NOT NULL THEN 'existing'
        WHEN n.submission_id = f.submission_id THEN 'inserted' ELSE 'duplicate' END AS outcome,
    n.submission_id AS first_submission_id, o.record_id AS stored_record_id,
    coalesce(o.record_id, {record_id("observations", "asset_id", "source_id", "ts")}) AS record_id
FROM valid_feed f
LEFT JOIN observations o USING (asset_id, source_id, ts)
LEFT JOIN new_feed n USING (asset_id, source_id, ts)
UNION ALL
SELECT submission_id, 'rejected', NULL, NULL, NULL FROM checked_feed WHERE NOT is_valid
"""

DEACTIVATE_ASSETS = f"""
WITH contenders AS (
    SELECT asset_id, valid_from, reason, ingested_at, status, record_id, NULL::BIGINT AS winner
    FROM asset_records
    WHERE record_kind <> 'version'
    UNION ALL
    SELECT asset_id, valid_from, coalesce(reason, 'not available anymore'), received_at, 'inactive',
        {record_id("asset_records", "asset_id", "valid_from", "'availability_marker'")}, request_id
    FROM deactivations
),
markers AS (
    SELECT * FROM contenders
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, valid_from ORDER BY winner IS NOT NULL, ingested_at, winner) = 1
)
SELECT request_id, asset_id, valid_from,
    CASE WHEN valid_from IS NULL THEN 'rejected' WHEN winner IS NULL THEN 'existing'
        WHEN winner = request_id THEN 'inserted' ELSE 'duplicate' END AS outcome,
    m.reason, ingested_at, status, record_id
FROM deactivations LEFT JOIN markers m USING (asset_id, valid_from)
"""

NORMALIZE_SYMBOLS = f"""
WITH {_DOWNLOADS}
SELECT download_id, provider_symbol, upper(provider_symbol) AS display_symbol,
    display_symbol || ' market instrument' AS name, asset_id,
    count(DISTINCT provider_symbol) OVER (PARTITION BY asset_id) AS symbols_per_asset
FROM downloads
"""

READ_DAILY_BARS = f"""
WITH {_LINES}
SELECT * FROM lines
"""

DAILY_BAR_RECEIPTS = f"""
WITH {BARS}
SELECT download_id, status, (status = 'loaded')::BIGINT AS sources, sources AS assets,
    sources * kept AS time_series, bad_line, bad_field
FROM checked
"""

BARS_TO_OBSERVATIONS = f"""
WITH {BARS}
SELECT asset_id, ts, 'dailybars-public' AS source_id, download_id, provider_symbol, open, high, low,
    close, volume, line_number,
    {record_id("observations", "asset_id", "source_id", "ts")} AS record_id
FROM succeeded JOIN parsed USING (download_id)
"""

INGEST_DAILY_BARS = f"""
WITH {BARS}
SELECT * FROM new_bars
"""

DAILY_BAR_CATALOG = f"""
WITH {BARS},
contenders AS (
    SELECT asset_id, symbol, name, asset_class, region, currency, NULL::BIGINT AS download_id,
        NULL::TIMESTAMP AS fetched_at
    FROM asset_records SEMI JOIN succeeded USING (asset_id)
    WHERE record_kind = 'version' AND valid_from = TIMESTAMP '2026-01-01'
    UNION ALL
    SELECT asset_id, upper(provider_symbol), upper(provider_symbol) || ' market instrument',
        coalesce(asset_class, 'stock'), coalesce(region, 'US'), coalesce(currency, 'USD'),
        download_id, fetched_at
    FROM succeeded
)
SELECT * EXCLUDE (fetched_at) FROM contenders
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at NULLS FIRST, download_id) = 1
"""

DAILY_BARS_TO_TREND = f"""
WITH {BARS},
bar_closes AS (SELECT asset_id, ts, epoch(ts) AS idx, close AS value FROM first_bars)
SELECT asset_id, coalesce(n, 0) AS bars, percent_change, coalesce(direction, 'unknown') AS direction
FROM (SELECT DISTINCT asset_id FROM succeeded)
LEFT JOIN ({signals("bar_closes", "asset_id")}) USING (asset_id)
"""

REBUILD_WAREHOUSE = f"""
WITH {PAYLOAD_RECORDS},
held AS (
    SELECT section, asset_id, source_id, record_time FROM submitted WHERE section <> 'sources'
    UNION
    SELECT 'markers', asset_id, NULL, valid_from FROM deactivations WHERE valid_from IS NOT NULL
)
SELECT asset_id, count(*) FILTER (section = 'assets') AS versions,
    count(*) FILTER (section = 'markers') AS markers, count(source_id) AS points,
    count(DISTINCT source_id) AS series,
    CASE first(section ORDER BY record_time DESC, section DESC) FILTER (section <> 'time_series')
        WHEN 'assets' THEN 'active' WHEN 'markers' THEN 'inactive' ELSE 'unknown' END AS state
FROM held
GROUP BY asset_id
"""

RESUME_INTERRUPTED_LOAD = f"""
WITH {PAYLOAD_RECORDS},
held(table_name, entity_id, was_stored) AS (
    SELECT 'data_sources', source_id, true FROM data_sources
    UNION ALL
    SELECT 'asset_records', asset_id, true FROM asset_records
    UNION ALL
    SELECT 'observations', asset_id, true FROM observations
    UNION ALL
    SELECT CASE section WHEN 'sources' THEN 'data_sources' WHEN 'assets' THEN 'asset_records'
        ELSE 'observations' END, coalesce(asset_id, source_id), false
    FROM new_records
)
SELECT table_name, entity_id, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after
FROM held
GROUP BY ALL
"""

DELIVERY_REJECTIONS = f"""
WITH {_VIOLATIONS}, {BARS}, {FEED},
causes(channel, section, field, problem, id, arrival) AS (
    SELECT 'payloads', section, field, problem, payload_id, received_at
    FROM violations JOIN payloads USING (payload_id)
    UNION ALL
    SELECT 'bar_downloads', '', coalesce(bad_field, ''), status, download_id, fetched_at
    FROM checked WHERE status <> 'loaded'
    UNION ALL
    SELECT 'deactivations', '', 'valid_from', 'missing', request_id, received_at
    FROM deactivations WHERE valid_from IS NULL
    UNION ALL
    SELECT 'point_feed', '',
        CASE WHEN asset_id IS NULL THEN 'asset_id' WHEN source_id IS NULL THEN 'source_id'
            WHEN ts IS NULL THEN 'ts'
            WHEN json_type(try_cast(indicators AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'indicators'
            WHEN json_type(try_cast(quality AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'quality'
            ELSE 'provenance' END,
        if(asset_id IS NULL OR source_id IS NULL OR ts IS NULL OR indicators IS NULL,
            'missing', 'invalid'),
        submission_id, received_at
    FROM checked_feed WHERE NOT is_valid
)
SELECT channel, section, field, problem, count(DISTINCT id) AS deliveries,
    min(arrival) AS first_seen, max(arrival) AS last_seen
FROM causes
GROUP BY ALL
"""


def _build_restore_query(backup_table: str, table: str) -> str:
    natural_key = NATURAL_KEYS[table]
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{rule}'"
        for rule, predicate in ROW_RULES[table].items()
    )
    return f"""(
    WITH judged AS (SELECT *, CASE {when_clauses} END AS cause FROM {backup_table}),
    sound AS (
        SELECT *, first(row_id) OVER (
            PARTITION BY {natural_key} ORDER BY ingested_at, row_id) AS kept_row_id
        FROM judged
        WHERE cause IS NULL
    ),
    kept AS (
        SELECT kept_row_id, record_id, {record_id(table, *natural_key.split(", "))} AS own_id,
            row_number() OVER (PARTITION BY record_id ORDER BY ingested_at, row_id) > 1 AS renamed
        FROM sound
        WHERE row_id = kept_row_id
    )
    SELECT '{backup_table}' AS table_name, row_id,
        CASE WHEN judged.cause IS NOT NULL THEN 'quarantined'
            WHEN row_id = kept_row_id THEN 'restored' ELSE 'duplicate' END AS outcome,
        judged.cause, kept_row_id, outcome = 'restored' AND renamed AS new_id,
        if(renamed, 'restored-' || own_id, kept.record_id) AS record_id
    FROM judged LEFT JOIN sound USING (row_id) LEFT JOIN kept USING (kept_row_id)
)"""


RESTORE_WAREHOUSE = " UNION ALL ".join(
    [
        _build_restore_query("backup_sources", "data_sources"),
        _build_restore_query("backup_assets", "asset_records"),
        _build_restore_query("backup_observations", "observations"),
    ]
)
