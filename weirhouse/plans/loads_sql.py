"""Reference DuckDB SQL for the expected results of the load, merge, copy and profiling jobs."""

VALIDATED_LINES = r"""
SELECT file_path, line_no, line_text, f,
       CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN f[1] = 'site_no' THEN 'header'
            WHEN len(f) != 5 THEN 'bad_width'
            WHEN NOT regexp_full_match(f[1], '\d{1,9}') THEN 'bad_site'
            WHEN f[2] = '' THEN 'bad_sku'
            WHEN NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d')
              OR (year(try_cast(f[3] AS DATE)) > 0) IS NOT TRUE THEN 'bad_date'
            WHEN NOT regexp_full_match(f[4], '-?\d{1,9}') THEN 'bad_quantity'
            WHEN f[5] != '' AND NOT regexp_full_match(f[5], '\d{1,8}(\.\d\d?)?') THEN 'bad_cost'
            ELSE 'ok' END AS status
FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ';')] AS f FROM lake_lines)
"""

LAKE_TEXT_LOAD = f"""
SELECT file_path, line_no, status, good[1]::INT AS site_no, good[2] AS sku,
       good[3]::DATE AS count_date, good[4]::INT AS quantity,
       nullif(good[5], '')::DECIMAL(10, 2) AS unit_cost
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS good FROM ({VALIDATED_LINES}))
"""

REJECTED_LINES = f"""
SELECT file_path, line_no, line_text, status FROM ({VALIDATED_LINES}) WHERE status LIKE 'bad%'
"""

RESENT_COUNT_FILES = """
SELECT file_path, landed_at, len(content) AS line_count,
       first_value(file_path) OVER same AS original_path,
       first_value(landed_at) OVER same AS original_landed_at
FROM (SELECT file_path, min(landed_at) AS landed_at,
             list({'no': line_no, 'text': line_text} ORDER BY line_no) AS content
      FROM lake_lines GROUP BY file_path)
WINDOW same AS (PARTITION BY content ORDER BY landed_at, file_path)
QUALIFY file_path != original_path
"""

_COUNTED_AND_BOOK_QUANTITIES = f"""
SELECT site_no, sku, count_date, quantity AS counted_quantity, unit_cost,
       (SELECT coalesce(sum(m.quantity), 0) FROM (SELECT DISTINCT * FROM stock_moves) m
        WHERE m.site_no = c.site_no AND m.sku = c.sku AND move_date <= count_date)::BIGINT
         AS book_quantity
FROM ({LAKE_TEXT_LOAD}) c JOIN lake_lines USING (file_path, line_no)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY site_no, sku, count_date
                           ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
"""

STOCK_COUNT_VARIANCES = f"""
SELECT * EXCLUDE (unit_cost), counted_quantity - book_quantity AS variance,
       (variance::DECIMAL(20, 0) * unit_cost)::DECIMAL(38, 2) AS variance_value
FROM ({_COUNTED_AND_BOOK_QUANTITIES})
"""

CURRENT_VALUES = (
    "SELECT DISTINCT move_id, sku, move_date, quantity, amount FROM stock_moves"
)

INVALID_CHANGES = """
SELECT DISTINCT *, if(move_id IS NULL, 'no_move', 'unknown_kind') AS problem FROM move_changes
WHERE move_id IS NULL OR change_kind IS NULL OR change_kind NOT IN ('I', 'U', 'D')
"""

LATEST_CHANGES = """
SELECT * FROM move_changes
WHERE move_id IS NOT NULL AND change_kind IN ('I', 'U', 'D')
QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

STAGED_UPSERT = f"""
WITH deciding AS ({LATEST_CHANGES})
SELECT move_id, sku, move_date, quantity, amount, change_id AS last_change_id
FROM deciding WHERE change_kind != 'D'
UNION ALL
SELECT *, NULL FROM ({CURRENT_VALUES}) WHERE move_id NOT IN (SELECT move_id FROM deciding)
"""

MOVE_HISTORY = f"""
WITH events AS (
  SELECT *, true AS present, NULL::TIMESTAMP AS changed_at, NULL AS change_id
  FROM ({CURRENT_VALUES})
  UNION
  SELECT move_id, sku, move_date, quantity, amount, change_kind != 'D', changed_at, change_id
  FROM move_changes WHERE move_id IS NOT NULL AND change_kind IN ('I', 'U', 'D')
), altering AS (
  SELECT * FROM (SELECT *, if(present, json_array(sku, move_date, quantity, amount::VARCHAR), NULL)
                             ::VARCHAR AS state FROM events)
  QUALIFY state IS DISTINCT FROM
          lag(state) OVER (PARTITION BY move_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT move_id, (sum(present::INT) OVER in_turn)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_turn AS valid_to, sku, move_date, quantity, amount
FROM altering
WINDOW in_turn AS (PARTITION BY move_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY present
"""

OVERWRITE_OWN_SOURCE = """
SELECT move_id, change_id, change_kind, changed_at, quantity, amount FROM move_changes
WHERE move_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

_COPIED_COLUMNS = {
    "stock_moves": """move_id object_id site_no sku move_kind move_date booked_at quantity amount
                      note label_bytes""",
    "move_changes": """change_id move_id change_kind changed_at landed_at sku move_date quantity
                       amount""",
    "db_objects": "object_id schema_id object_name type_desc created_at",
}

WAREHOUSE_COPY = " UNION ALL ".join(
    f"""
    SELECT upper('{table}') AS table_name, upper('{column}') AS column_name, {column_no} AS column_no,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """
    for table, columns in _COPIED_COLUMNS.items()
    for column_no, column in enumerate(columns.split(), 1)
)

COLUMN_TYPE_SIZING = """
SELECT object_id,
       'VARCHAR(' || greatest(max(strlen(sku)), 1) || ')' AS sku_type,
       'VARCHAR(' || greatest(max(strlen(note)), 1) || ')' AS note_type,
       if(bool_or(quantity NOT BETWEEN -32768 AND 32767), 'INT', 'SMALLINT') AS quantity_type,
       'DECIMAL(' || (coalesce(max(length(digits[1])), 1) + coalesce(max(decimals), 0))
         || ',' || coalesce(max(decimals), 0) || ')' AS amount_type
FROM (SELECT *, string_split(abs(amount)::VARCHAR, '.') AS digits,
             length(rtrim(digits[2], '0')) AS decimals
      FROM stock_moves)
GROUP BY object_id
"""

HOT_SPLIT_VALUES = """
SELECT column_name, value_text, count(*) AS row_estimate
FROM (SELECT unnest(['object_id', 'site_no', 'sku']) AS column_name,
             unnest([object_id::VARCHAR, site_no::VARCHAR, sku]) AS value_text
      FROM stock_moves)
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
HAVING 100 * count(*) >= (SELECT count(*) FROM stock_moves)
"""
