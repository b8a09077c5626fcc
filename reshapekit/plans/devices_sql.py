"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.devices`.

DuckDB re-serializes numbers, objects and arrays, so results match only for feeds that write them
in their most compact form. The tests check other representations against Python's JSON parser.
"""

_DOCUMENTS_CTE = """
WITH RECURSIVE lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND starts_with(ltrim(raw_line), '{')
                   THEN raw_line::JSON END AS doc
    FROM json_lines
), documents AS (
    SELECT line_id, received_at, doc,
           if(json_type(doc, 'key2') = 'VARCHAR', doc ->> 'key2', NULL) AS source,
           if(json_type(doc, 'key3') = 'OBJECT', doc -> 'key3', NULL) AS payload
    FROM lines WHERE doc IS NOT NULL
), nested AS (
    SELECT line_id, received_at, source, m.key AS field, m.type AS json_kind,
           m.value ->> '$' AS field_value
    FROM documents, json_each(payload) m
)
"""

LOAD_JSON_BY_SAMPLE = f"""
{_DOCUMENTS_CTE}
SELECT doc ->> 'key1' AS key1, doc ->> 'key2' AS key2,
       CASE WHEN json_type(doc, 'key3') = 'OBJECT' THEN struct_pack(
           model := doc ->> '$.key3.model', lot := doc ->> '$.key3.lot',
           reading := doc ->> '$.key3.reading') END AS key3
FROM lines WHERE trim(raw_line, ' ') <> ''
"""

DISCOVER_NESTED_KEYS = (
    f"{_DOCUMENTS_CTE} SELECT field, count(*) AS n_rows FROM nested GROUP BY field"
)

LOAD_JSON_ALL_KEYS = f"""
{_DOCUMENTS_CTE} SELECT line_id, field, field_value FROM nested WHERE json_kind <> 'NULL'
"""

STREAM_KEY_REGISTRY = f"""
{_DOCUMENTS_CTE}
SELECT source, field, count(*) AS n_rows, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM nested GROUP BY source, field
"""

SAMPLE_SCHEMA_DRIFT = f"""
{_DOCUMENTS_CTE}, model AS (
    SELECT schema_text::JSON AS doc FROM schema_files WHERE dataset = 'device_feed'
), scopes AS (
    SELECT source, 'top' AS scope, json_keys(doc) AS held,
           (SELECT json_keys(doc) FROM model) AS expected
    FROM documents
    UNION ALL
    SELECT source, 'key3', coalesce(json_keys(payload), []),
           (SELECT json_keys(doc, 'key3') FROM model)
    FROM documents
), differences AS (
    SELECT source, scope, unnest([k FOR k IN held IF NOT list_contains(expected, k)]) AS field,
           'extra' AS drift
    FROM scopes
    UNION ALL
    SELECT source, scope, unnest([k FOR k IN expected IF NOT list_contains(held, k)]), 'missing'
    FROM scopes
)
SELECT source, scope, field, drift, count(*) AS n_rows FROM differences GROUP BY ALL
"""

FLATTEN_JSON_DEEP = f"""
{_DOCUMENTS_CTE}, tree AS (
    SELECT line_id, '' AS pointer, 'OBJECT' AS json_kind, doc AS node FROM documents
    UNION ALL
    SELECT line_id, pointer || '/' || replace(replace(m.key, '~', '~0'), '/', '~1'), m.type, m.value
    FROM tree, json_each(node) m WHERE json_kind IN ('OBJECT', 'ARRAY')
)
SELECT line_id, pointer,
       CASE WHEN json_kind = 'VARCHAR' THEN 'string'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_kind) END AS kind,
       if(json_kind IN ('OBJECT', 'ARRAY', 'NULL'), NULL, node ->> '$') AS leaf_value
FROM tree
WHERE pointer <> '' AND (json_kind NOT IN ('OBJECT', 'ARRAY') OR length(node::VARCHAR) = 2)
"""

DRAFT_SOURCE_RECORDS = f"""
{_DOCUMENTS_CTE}, fields AS (
    SELECT source, field, count(kind) AS n_filled,
           if(field = max(field) OVER (PARTITION BY source, lower(field)), field,
              field || '_' || left(md5(field), 8)) AS name,
           CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS type_name
    FROM (SELECT *, nullif(json_kind, 'NULL') AS kind FROM nested) GROUP BY source, field
)
SELECT s.source, n_rows,
       coalesce(string_agg('`' || replace(name, '`', '``') || '` ' || type_name
                           || if(n_filled = n_rows, ' not null', ''), ', ' ORDER BY field), '')
           AS record_type,
       coalesce(list(field ORDER BY field) FILTER (field IS NOT NULL), []) AS json_keys
FROM (SELECT source, count(*) AS n_rows FROM documents GROUP BY source) s
LEFT JOIN fields f ON f.source IS NOT DISTINCT FROM s.source
GROUP BY s.source, n_rows
"""

MERGE_DEVICE_STATE = f"""
{_DOCUMENTS_CTE}, latest AS (
    SELECT doc ->> 'key1' AS device, field, field_value, json_kind
    FROM documents LEFT JOIN nested USING (line_id, received_at) WHERE device IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY device, field ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT device,
       coalesce(list(struct_pack(field, field_value) ORDER BY field)
                    FILTER (json_kind <> 'NULL'), []) AS state
FROM latest GROUP BY device
"""
