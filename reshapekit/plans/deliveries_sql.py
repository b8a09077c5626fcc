"""DuckDB reference queries for the jobs in :mod:`reshapekit.plans.deliveries`."""

# Split each line into fields and match them to descriptor columns by 1-based position.
_FIELDS_CTE = """
WITH lines AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1) AS written
    FROM csv_lines WHERE trim(raw_line, ' ') <> ''
), entries AS (
    SELECT dataset, unnest(schema_text::JSON[]) AS entry,
           generate_subscripts(schema_text::JSON[], 1) AS place
    FROM (SELECT dataset, schema_text::JSON AS schema_text
          FROM schema_files WHERE schema_kind = 'descriptor')
), described AS (
    SELECT dataset, place, entry ->> 'name' AS column_name, entry ->> '_type' AS type_name,
           (entry ->> 'trim')::BOOLEAN AS trims, (entry ->> 'nullable')::BOOLEAN AS is_nullable,
           (entry ->> 'primaryKey')::BOOLEAN AS is_key,
           bool_and((entry ->> '_type') IN ('integer', 'double', 'string', 'date', 'bool'))
               OVER (PARTITION BY dataset) AS usable
    FROM entries
), fields AS (
    SELECT *, trim(written[place], '"') AS field FROM lines JOIN described USING (dataset)
)
"""

# Cast the "text" column to each supported type; invalid values become NULL.
_CAST_COLUMNS = r"""
if(regexp_full_match(text, '[+-]?\d+'), TRY_CAST(text AS INTEGER), NULL) AS as_integer,
if(regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'), TRY_CAST(text AS DOUBLE), NULL)
    AS as_double,
if(regexp_full_match(text, '\d{4}\.\d\d\.\d\d'), try_strptime(text, '%Y.%m.%d')::DATE, NULL)
    AS as_date,
CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_bool
"""

_IS_NULL_EXPR = """
CASE type_name WHEN 'integer' THEN as_integer IS NULL WHEN 'double' THEN as_double IS NULL
     WHEN 'date' THEN as_date IS NULL WHEN 'bool' THEN as_bool IS NULL ELSE text IS NULL END
"""

# Cell values as parsed by a plain CSV load, ignoring the descriptor's trim setting.
_LOADED_CTE = f"""
{_FIELDS_CTE}, cells AS (
    SELECT *, {_CAST_COLUMNS} FROM (
        SELECT *, CASE WHEN written[place] = '' OR field = 'null' THEN NULL
                       WHEN type_name = 'double' THEN trim(field, ' ') ELSE field END AS text
        FROM fields
    )
)
"""

# Cell values after applying the descriptor's trim setting.
_CLEANED_CTE = f"""
{_FIELDS_CTE}, cells AS (
    SELECT *, {_CAST_COLUMNS} FROM (
        SELECT *, nullif(nullif(if(trims, trim(field, ' '), field), ''), 'null') AS text FROM fields
    )
)
"""

_EMPLOYEE_COLUMNS = """
max(as_integer) FILTER (column_name = 'id') AS id,
max(as_double) FILTER (column_name = 'salary') AS salary,
max(as_date) FILTER (column_name = 'dob') AS dob,
max(text) FILTER (column_name = 'department') AS department
"""

LOAD_CSV_BY_DESCRIPTOR = f"""
{_LOADED_CTE} SELECT {_EMPLOYEE_COLUMNS} FROM cells WHERE dataset = 'employee' GROUP BY line_id
"""

STREAM_CSV_INGEST = f"""
{_LOADED_CTE}
SELECT max(as_integer) FILTER (column_name = 'employee_id') AS employee_id,
       max(as_date) FILTER (column_name = 'work_day') AS work_day,
       max(as_double) FILTER (column_name = 'hours_worked') AS hours_worked,
       max(as_bool) FILTER (column_name = 'off_site') AS off_site,
       max(text) FILTER (column_name = 'remark') AS remark
FROM cells WHERE dataset = 'shift' GROUP BY line_id
"""

LOAD_ALL_DESCRIBED_DATASETS = f"""
{_LOADED_CTE}
SELECT dataset, column_name, type_name, count(*) AS n_rows, count(*) FILTER ({_IS_NULL_EXPR}) AS n_null
FROM cells WHERE usable GROUP BY dataset, column_name, type_name
"""

MERGE_EMPLOYEE_DELIVERIES = f"""
{_CLEANED_CTE}, employees AS (
    SELECT {_EMPLOYEE_COLUMNS}, delivered_at, line_id
    FROM cells WHERE dataset = 'employee' GROUP BY delivered_at, line_id
)
SELECT * FROM employees WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, line_id DESC) = 1
"""

QUARANTINE_CSV_LINES = f"""
{_CLEANED_CTE}, faults AS (
    SELECT line_id, count(*) <> max(len(written)) AS miscounted,
           arg_min(column_name, place) FILTER (text IS NOT NULL AND {_IS_NULL_EXPR}) AS misfit,
           arg_min(column_name, place) FILTER (text IS NULL AND NOT is_nullable) AS unfilled
    FROM cells WHERE usable GROUP BY line_id
)
SELECT line_id, dataset,
       CASE WHEN miscounted IS NULL THEN 'no_descriptor' WHEN miscounted THEN 'field_count'
            WHEN misfit IS NOT NULL THEN 'bad_value' WHEN unfilled IS NOT NULL THEN 'required'
       END AS reason,
       CASE WHEN NOT miscounted THEN coalesce(misfit, unfilled) END AS column_name
FROM lines LEFT JOIN faults USING (line_id) WHERE reason IS NOT NULL
"""

PRIMARY_KEY_VIOLATIONS = f"""
{_CLEANED_CTE}, keyed AS (
    SELECT line_id, dataset, file_name, raw_line, list(text ORDER BY place) AS key_values
    FROM cells WHERE is_key GROUP BY ALL HAVING count(text) = count(*)
)
SELECT min(line_id) AS first_line_id, dataset, file_name, key_values, count(*) AS n_lines,
       count(DISTINCT raw_line) AS n_variants
FROM keyed GROUP BY dataset, file_name, key_values HAVING n_lines > 1
"""

DRAFT_CSV_DESCRIPTORS = f"""
{_FIELDS_CTE}, texts AS (
    SELECT dataset, (generate_subscripts(written, 1) - 1)::INTEGER AS pos,
           trim(trim(unnest(written), '"'), ' ') AS text
    FROM lines
), counts AS (
    SELECT dataset, pos, count(*) AS n_values,
           [count(as_integer), count(as_double) FILTER (text NOT ILIKE '%e%'),
            count(as_date), count(as_bool), count(*)] AS fitting
    FROM (SELECT *, {_CAST_COLUMNS} FROM texts WHERE text NOT IN ('', 'null')) GROUP BY dataset, pos
), chosen AS (
    SELECT *, list_position([n * 10 >= n_values * 9 FOR n IN fitting], true) AS best FROM counts
)
SELECT dataset, pos, ['integer', 'double', 'date', 'bool', 'string'][best] AS type_name,
       n_values, fitting[best] AS n_fitting
FROM chosen
"""

EMPLOYEE_HISTORY = f"""
{_CLEANED_CTE}, employees AS (
    SELECT {_EMPLOYEE_COLUMNS}, delivered_at AS valid_from, line_id
    FROM cells WHERE dataset = 'employee' GROUP BY delivered_at, line_id
), versions AS (
    SELECT *, CASE WHEN row_number() OVER sent > 1 THEN [name FOR name IN [
                  if(salary IS DISTINCT FROM lag(salary) OVER sent, 'salary', NULL),
                  if(dob IS DISTINCT FROM lag(dob) OVER sent, 'dob', NULL),
                  if(department IS DISTINCT FROM lag(department) OVER sent, 'department', NULL)
              ] IF name IS NOT NULL] END AS changed
    FROM employees WHERE id IS NOT NULL
    WINDOW sent AS (PARTITION BY id ORDER BY valid_from, line_id)
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, line_id) AS valid_to
FROM versions WHERE changed IS NULL OR changed <> []
"""

UNKNOWN_SHIFT_EMPLOYEES = f"""
{_CLEANED_CTE}
SELECT as_integer AS employee_id, count(*) AS n_rows
FROM cells
ANTI JOIN (FROM cells WHERE dataset = 'employee' AND column_name = 'id') USING (as_integer)
WHERE dataset = 'shift' AND column_name = 'employee_id' AND as_integer IS NOT NULL
GROUP BY as_integer
"""

CONVERT_CSV_DIALECT = rf"""
{_FIELDS_CTE}, cells AS (
    SELECT line_id, dataset, place,
           if(cell IN ('', 'null', '"null"'), NULL, trim(cell, '"')) AS text
    FROM lines, unnest(written) WITH ORDINALITY w(cell, place)
    WHERE dataset IN (SELECT dataset FROM described WHERE usable)
), converted AS (
    SELECT *, if(type_name = 'date', strftime(as_date, '%d/%m/%Y'), text) AS value
    FROM (SELECT *, {_CAST_COLUMNS} FROM cells) LEFT JOIN described USING (dataset, place)
)
SELECT line_id, dataset,
       string_agg(CASE WHEN value IS NULL THEN '\N'
                       WHEN trim(value, ' ') = '' OR contains(value, ';') THEN '"' || value || '"'
                       ELSE value END, ';' ORDER BY place) AS new_line
FROM converted GROUP BY line_id, dataset
"""
