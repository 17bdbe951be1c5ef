"""DuckDB SQL for the expected results of the export jobs."""

from weirhouse.plans.access_sql import (
    ANALYST_IS_ADMITTED,
    CHECKED_SESSIONS,
    MANAGED_GROUPS,
)
from weirhouse.plans.grants_sql import SCHEMA_GRANTS
from weirhouse.plans.loads_sql import CURRENT_VALUES, STAGED_UPSERT

_PARSE_DATE = r"""CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} >= '0001'
                      THEN try_cast({0} AS DATE) END"""

EXPORT_CALLS = f"""
SELECT *, {_PARSE_DATE.format("date_ini")} AS first_day, {_PARSE_DATE.format("date_end")} AS last_day
FROM (SELECT DISTINCT call_id, session_id, called_at, schema_name, table_name, timed_out,
             unnest(export_args)
      FROM access_calls WHERE call_kind = 'export')
"""

EXPORT_DECISIONS = f"""
SELECT call_id, acting_group, allowed IS TRUE AS group_ok,
       (acting_group = 'APP_ADMIN' OR grant_count > 0) IS TRUE AS schema_ok,
       (acting_group = 'APP_ADMIN' OR coalesce(target_env, 'UAT') = 'UAT') IS TRUE
         AS environment_ok,
       CASE WHEN NOT group_ok THEN 'denied_group' WHEN NOT schema_ok THEN 'denied_schema'
            WHEN NOT environment_ok THEN 'denied_environment' ELSE 'allowed' END AS verdict
FROM ({EXPORT_CALLS}) c
LEFT JOIN ({CHECKED_SESSIONS}) USING (session_id)
LEFT JOIN ({SCHEMA_GRANTS}) g ON principal_name = acting_group AND g.schema_name = c.schema_name
"""

EXPORT_PATH_COLLISIONS = f"""
SELECT coalesce(target_env, 'UAT') AS target_env,
       coalesce(array_to_string(
         [name FOR name IN string_split(target_path, '/') IF name NOT IN ('', '.')], '/'), '')
         AS location,
       count(DISTINCT table_ref) AS table_count, count(*) AS export_count,
       last(table_ref ORDER BY called_at, call_id) AS holding_table,
       max(called_at) AS last_export_at
FROM (SELECT *, schema_name || '.' || table_name AS table_ref FROM ({EXPORT_CALLS}))
JOIN ({EXPORT_DECISIONS}) USING (call_id)
WHERE verdict = 'allowed' AND target_path IS NOT NULL AND table_ref IS NOT NULL
GROUP BY 1, 2
HAVING table_count > 1
"""

VALIDATED_EXPORTS = f"""
SELECT *,
       CASE WHEN object_id IS NULL THEN 'unknown_table'
            WHEN (date_ini IS NULL) != (first_day IS NULL)
              OR (date_end IS NULL) != (last_day IS NULL) THEN 'bad_date'
            WHEN coalesce(date_ini, date_end) IS NOT NULL
             AND coalesce(date_var, '') NOT IN ('move_date', 'booked_at') THEN 'bad_column'
            ELSE 'ok' END AS status
FROM ({EXPORT_CALLS})
LEFT JOIN (SELECT schema_name, object_name AS table_name, object_id
           FROM db_objects JOIN db_schemas USING (schema_id)) USING (schema_name, table_name)
"""

_DAY = "if(date_var = 'move_date', move_date, booked_at::DATE)"
_MOVE_JOIN_CONDITION = f"""
m.object_id = r.object_id AND status = 'ok'
AND (first_day IS NULL OR {_DAY} >= first_day) AND (last_day IS NULL OR {_DAY} <= last_day)
"""

EXPORT_ROW_COUNTS = f"""
SELECT call_id, status, if(status = 'ok', count(move_id), NULL) AS row_count,
       sum(amount) AS amount_total
FROM ({VALIDATED_EXPORTS}) r LEFT JOIN stock_moves m ON {_MOVE_JOIN_CONDITION}
GROUP BY call_id, status
"""

_RUNNABLE_EXPORTS = f"""
SELECT * REPLACE (coalesce(target_env, 'UAT') AS target_env)
FROM ({VALIDATED_EXPORTS}) JOIN ({EXPORT_DECISIONS}) USING (call_id)
WHERE status = 'ok' AND verdict = 'allowed'
QUALIFY rank() OVER (PARTITION BY schema_name, table_name ORDER BY called_at DESC, call_id DESC) = 1
"""

EXPORT_BATCH = f"""
SELECT call_id, target_env, target_path, move_id, move_date, amount
FROM ({_RUNNABLE_EXPORTS}) r JOIN stock_moves m ON {_MOVE_JOIN_CONDITION}
"""

EXPORT_DELIVERY = rf"""
WITH targets AS MATERIALIZED (
  SELECT *, '/' || trim(target_path, '/') || '/' AS place,
         (target_env IN ('UAT', 'NFT', 'PRO') AND NOT regexp_matches(place, '/\.?\.?/')) IS TRUE
           AS sound
  FROM ({_RUNNABLE_EXPORTS})
), judged AS (
  SELECT *, CASE WHEN NOT sound THEN 'bad_target' WHEN EXISTS (
              SELECT 1 FROM targets later
              WHERE later.sound AND later.target_env = own.target_env
                AND (later.called_at, later.call_id) > (own.called_at, own.call_id)
                AND (starts_with(later.place, own.place) OR starts_with(own.place, later.place))
            ) THEN 'superseded' ELSE 'delivered' END AS outcome
  FROM targets own
)
SELECT call_id, target_env, target_path, outcome AS status,
       if(outcome = 'delivered', count(move_id), NULL) AS row_count,
       if(outcome = 'delivered', sum(amount), NULL) AS amount_total
FROM judged r LEFT JOIN stock_moves m ON {_MOVE_JOIN_CONDITION}
GROUP BY call_id, target_env, target_path, outcome
"""

EXPORT_COVERAGE_GAPS = f"""
WITH covered AS (
  SELECT DISTINCT schema_name, table_name,
         unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
  FROM ({EXPORT_CALLS})
  WHERE schema_name IS NOT NULL AND table_name IS NOT NULL AND date_var = 'move_date'
    AND timed_out IS NOT TRUE
)
SELECT schema_name, table_name,
       lag(day) OVER (PARTITION BY schema_name, table_name ORDER BY day) + 1 AS gap_start,
       day - 1 AS gap_end, (day - gap_start)::INT AS gap_days
FROM covered
QUALIFY gap_days > 0
"""

_CORE_GRANTEES = (
    f"SELECT principal_name FROM ({SCHEMA_GRANTS}) WHERE schema_name = 'core'"
)

EXPORT_DATE_WINDOW = f"""
SELECT * EXCLUDE (label_bytes), hex(label_bytes) AS label_hex FROM stock_moves
WHERE move_date BETWEEN '2024-01-01' AND '2024-06-30'
  AND {ANALYST_IS_ADMITTED} AND 'APP_CORE' IN ({_CORE_GRANTEES})
"""

EXPORT_WHOLE_TABLE = f"""
SELECT object_id, count(*) AS row_count, count(*) - count(move_date) AS undated_rows,
       min(move_date) AS first_date, max(move_date) AS last_date, sum(amount) AS amount_total,
       sum(length(note))::BIGINT AS note_chars, sum(octet_length(label_bytes))::BIGINT AS label_size
FROM stock_moves
WHERE 'APP_CORE' IN (SELECT group_name FROM ({MANAGED_GROUPS}))
  AND 'APP_ADMIN_PRO' IN ({_CORE_GRANTEES})
GROUP BY object_id
"""

EXPORT_INCREMENTAL = """
SELECT CASE WHEN booked_at < '2023-12-01' THEN 1 WHEN booked_at < '2024-06-01' THEN 2
            ELSE 4 END AS run_no,
       move_id, move_date, booked_at, amount
FROM stock_moves WHERE booked_at < '2024-12-01'
"""

EXPORT_MONTH_REFRESH = f"""
SELECT coalesce(strftime(move_date, '%Y-%m'), 'none') AS export_month,
       count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       sum(amount) FILTER (stays) AS amount_total, bool_or(was != stays) AS rewritten
FROM (SELECT move_date, amount, bool_or(NOT later) AS was, bool_or(later) AS stays
      FROM (SELECT *, false AS later FROM ({CURRENT_VALUES})
            UNION ALL SELECT * EXCLUDE (last_change_id), true FROM ({STAGED_UPSERT}))
      GROUP BY move_id, sku, move_date, quantity, amount)
GROUP BY export_month
"""
