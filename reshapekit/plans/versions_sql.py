"""DuckDB SQL equivalents of the jobs in :mod:`reshapekit.plans.versions`."""

_ELEMENTS_CTE = """
WITH reports AS (
    SELECT DISTINCT ON (report_id) *,
           CASE WHEN NOT json_valid(versions_json) THEN []
                WHEN json_type(versions_json) = 'ARRAY' THEN json_extract(versions_json, '$[*]')
                WHEN json_type(versions_json) = 'OBJECT' THEN [versions_json::JSON] END AS items
    FROM version_reports
), usable AS (
    FROM reports WHERE CASE WHEN json_valid(versions_json)
        THEN items = [] OR list_bool_and([json_type(item) = 'OBJECT' FOR item IN items]) END
), listed AS (
    SELECT report_id, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS item
    FROM usable
), elements AS (
    SELECT report_id, pos, item ->> 'version' AS version,
           CASE WHEN regexp_full_match((item -> 'count')::VARCHAR, '-?[0-9]{1,38}')
                THEN (item ->> 'count')::DECIMAL(38, 0) END AS count
    FROM listed
)
"""

PARSE_VERSION_ARRAYS = f"{_ELEMENTS_CTE} SELECT * FROM elements"

EXPORT_VERSION_SUMMARIES = f"""
{_ELEMENTS_CTE}, nested AS (
    SELECT report_id, list(struct_pack(version, count) ORDER BY pos) AS version_data
    FROM elements GROUP BY report_id
)
SELECT report_id, total_users, coalesce(version_data, []) AS version_data
FROM reports LEFT JOIN nested USING (report_id)
"""

NEST_VERSION_TOTALS = f"""
{_ELEMENTS_CTE}
SELECT 100500 AS total_users,
       coalesce(list(struct_pack(version, count) ORDER BY version NULLS FIRST), []) AS version_data
FROM (SELECT version, sum(count) AS count FROM elements GROUP BY version)
"""

VERSION_MAJOR_PIVOT = f"""
{_ELEMENTS_CTE}, latest AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY reported_at DESC, report_id DESC) = 1
), majors AS (
    SELECT report_id, coalesce(split_part(version, '.', 1), '') AS major, count FROM elements
)
SELECT app, report_id, total_users,
       coalesce(sum(count) FILTER (major = '6'), 0) AS major_6,
       coalesce(sum(count) FILTER (major = '7'), 0) AS major_7,
       coalesce(sum(count) FILTER (major = '8'), 0) AS major_8,
       coalesce(sum(count) FILTER (major = '9'), 0) AS major_9,
       coalesce(sum(count) FILTER (major NOT IN ('6', '7', '8', '9')), 0) AS major_other
FROM latest LEFT JOIN majors USING (report_id)
GROUP BY app, report_id, total_users
"""

VERSION_COUNT_CHANGES = f"""
{_ELEMENTS_CTE}, pairs AS (
    SELECT app, report_id,
           lag(report_id) OVER (PARTITION BY app ORDER BY reported_at, report_id) AS previous_id
    FROM usable QUALIFY previous_id IS NOT NULL
), totals AS (
    SELECT report_id AS id, version, sum(count) AS total FROM elements GROUP BY ALL
)
SELECT app, report_id, previous_id AS previous_report_id, version,
       max(total) FILTER (id = previous_id) AS old_count,
       max(total) FILTER (id = report_id) AS new_count
FROM (SELECT *, unnest([previous_id, report_id]) AS id FROM pairs) JOIN totals USING (id)
GROUP BY ALL HAVING old_count IS DISTINCT FROM new_count
"""

LOAD_JSON_ARRAYS_INFERRED = f"""
{_ELEMENTS_CTE}, cells AS (
    SELECT report_id, pos, m.key AS field, m.type AS kind, m.value::VARCHAR AS source,
           m.value ->> '$' AS text
    FROM listed, json_each(item) m WHERE m.type <> 'NULL'
), types AS (
    SELECT field,
           CASE WHEN bool_and(regexp_full_match(source, '-?[0-9]+')
                              AND TRY_CAST(source AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(source, '-?[0-9]{{1,38}}')) THEN 'decimal'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS data_type
    FROM cells GROUP BY field
)
SELECT report_id, pos, field, data_type,
       if(data_type IN ('double', 'struct', 'array'), NULL, text) AS field_value
FROM cells JOIN types USING (field)
"""

SYNC_VERSIONS_TO_DATABASE = f"""
{_ELEMENTS_CTE}, latest AS (
    SELECT step, app, report_id FROM usable, (VALUES (1), (2)) steps(step)
    WHERE app IS NOT NULL AND (step = 2 OR reported_at < '2025-06-01')
    QUALIFY row_number() OVER (PARTITION BY step, app ORDER BY reported_at DESC, report_id DESC) = 1
), entries AS (
    SELECT step, app, version, sum(count) AS count
    FROM latest JOIN listed USING (report_id) JOIN elements USING (report_id, pos)
    WHERE json_type(item, 'version') = 'VARCHAR' GROUP BY ALL
)
SELECT b.app, b.version, b.count,
       if(a.step = 1 AND a.count IS NOT DISTINCT FROM b.count, 1, 2) AS written_in
FROM entries b LEFT JOIN entries a ON a.step = 1 AND a.app = b.app AND a.version = b.version
WHERE b.step = 2
"""
