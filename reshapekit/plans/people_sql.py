"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.people`.

DuckDB reformats JSON numbers, arrays and objects, so these queries only match for feeds that
serialize them in their shortest form. Other formats are tested against Python's JSON parser.
"""

_USD_PATTERN = r"'USD (\d+),?(\d+)[^\n\r\x{85}\x{2028}\x{2029}]\d+'"

_PEOPLE_CTE = """
WITH RECURSIVE lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND starts_with(ltrim(raw_line), '{')
                   THEN raw_line::JSON END AS doc
    FROM person_lines WHERE trim(raw_line, ' ') <> ''
), people AS (
    SELECT *, doc ->> 'name' AS name, doc ->> 'phone' AS phone, doc ->> 'price' AS price,
           doc ->> '$.address.street' AS street, doc ->> '$.address.number' AS number,
           doc ->> '$.address.postcode' AS postcode
    FROM lines
)
"""

EXTRACT_THIRD_USD_PRICE = f"""
{_PEOPLE_CTE}
SELECT name, phone, street, number, postcode, price,
       if(price IS NULL, NULL, coalesce(regexp_extract_all(price, {_USD_PATTERN})[3], ''))
           AS price_in_dollars
FROM people
"""

MERGE_PEOPLE_BY_HASH_KEY = f"""
{_PEOPLE_CTE}
SELECT sha256(name || '|' || phone) AS person_key, name, phone, street, number, postcode,
       received_at, line_id
FROM people WHERE name IS NOT NULL AND phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY received_at DESC, line_id DESC) = 1
"""

QUARANTINE_PERSON_LINES = f"""
{_PEOPLE_CTE}, checked AS (
    SELECT *, [m FOR m IN ['name', 'phone', 'price', 'address', 'address.street',
                           'address.number', 'address.postcode']
               IF json_type(doc, '$.' || m) NOT IN ('NULL', if(m = 'address', 'OBJECT', 'VARCHAR'))
              ][1] AS misfit
    FROM people
)
SELECT line_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN misfit IS NOT NULL THEN 'wrong_type'
            WHEN price IS NULL THEN 'no_price' END AS reason,
       if(doc IS NULL, NULL, coalesce(misfit, 'price')) AS field
FROM checked WHERE reason IS NOT NULL
"""

_AMOUNTS_CTE = rf"""
{_PEOPLE_CTE}, matched AS (
    SELECT line_id, (generate_subscripts(matches, 1) - 1)::INTEGER AS match_index,
           unnest(matches) AS match_text
    FROM (SELECT line_id, regexp_extract_all(price, {_USD_PATTERN}) AS matches
          FROM people WHERE json_type(doc, 'price') = 'VARCHAR')
), amounts AS (
    SELECT *, replace(match_text[5:], ',', '') AS digits,
           CASE WHEN regexp_full_match(digits, '\d{{1,20}}(\.\d{{0,18}})?')
                THEN digits::DECIMAL(38, 18) END AS amount
    FROM matched
)
"""

ALL_USD_AMOUNTS = (
    f"{_AMOUNTS_CTE} SELECT line_id, match_index, match_text, amount FROM amounts"
)

USD_TOTALS_BY_POSTCODE = f"""
{_AMOUNTS_CTE}
SELECT postcode, count(DISTINCT line_id) AS n_lines, count(amount) AS n_amounts,
       coalesce(sum(amount), 0) AS total, max(amount) AS largest
FROM people LEFT JOIN amounts USING (line_id) WHERE doc IS NOT NULL GROUP BY postcode
"""

_CANDIDATES_CTE = f"""
{_PEOPLE_CTE}, tops AS (
    SELECT line_id, m.id AS place, m.key, m.type, m.value FROM lines, json_each(doc) m
), candidates AS (
    SELECT line_id, place, key AS field, value ->> '$' AS text FROM tops WHERE type = 'VARCHAR'
    UNION ALL
    SELECT line_id, place, c.key,
           CASE WHEN c.type IN ('OBJECT', 'ARRAY') THEN '' WHEN c.type = 'NULL' THEN 'null'
                ELSE c.value ->> '$' END
    FROM tops t, json_each(t.value) c WHERE t.type = 'OBJECT'
), gathered AS (
    SELECT line_id, field, list(text ORDER BY place) AS texts FROM candidates GROUP BY ALL
)
"""

FLATTEN_JSON_ONE_LEVEL = f"""
{_CANDIDATES_CTE} SELECT line_id, field, texts[-1] AS field_value FROM gathered
"""

FLATTEN_KEY_COLLISIONS = f"""
{_CANDIDATES_CTE}
SELECT line_id, field, texts[-1] AS kept_value, texts[:-2] AS lost_values
FROM gathered WHERE len(texts) > 1
"""

FLATTENED_RECORD_SHAPES = f"""
{_CANDIDATES_CTE}, shapes AS (
    SELECT line_id, list(field ORDER BY field) AS shape FROM gathered GROUP BY line_id
)
SELECT min(line_id) AS first_line_id, coalesce(shape, []) AS fields, count(*) AS n_rows
FROM lines LEFT JOIN shapes USING (line_id) WHERE doc IS NOT NULL GROUP BY shape
"""

_JSON_FIELDS_CTE = f"""
{_PEOPLE_CTE}, tree AS (
    SELECT '' AS pointer, []::VARCHAR[] AS above, 'OBJECT' AS json_kind, doc AS node
    FROM lines WHERE doc IS NOT NULL
    UNION ALL
    SELECT pointer || '/' || replace(replace(m.key, '~', '~0'), '/', '~1'),
           list_append(above, pointer), m.type, m.value
    FROM tree, json_each(node) m WHERE json_kind = 'OBJECT'
), members AS (
    SELECT pointer, above,
           CASE json_kind WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'bigint'
                WHEN 'OBJECT' THEN 'struct' WHEN 'NULL' THEN NULL ELSE lower(json_kind) END AS kind
    FROM tree WHERE pointer <> ''
)
"""

INFER_JSON_SCHEMA = f"""
{_JSON_FIELDS_CTE}, typed AS (
    SELECT pointer, above, count(*) AS n_rows,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string'
           END AS data_type
    FROM members GROUP BY pointer, above
)
SELECT pointer, data_type, n_rows FROM typed t
WHERE NOT EXISTS (
    SELECT 1 FROM typed a WHERE list_contains(t.above, a.pointer) AND a.data_type <> 'struct'
)
"""

PERSON_TYPE_CONFLICTS = f"""
{_JSON_FIELDS_CTE}
SELECT pointer, kind AS data_type, count(*) AS n_rows FROM members WHERE kind IS NOT NULL
GROUP BY pointer, kind QUALIFY count(*) OVER (PARTITION BY pointer) > 1
"""
