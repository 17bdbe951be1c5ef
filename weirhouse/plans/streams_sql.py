"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from weirhouse.plans.access_sql import CHECKED_SESSIONS
from weirhouse.plans.activity_sql import CALLS
from weirhouse.plans.loads_sql import LATEST_CHANGES, LAKE_TEXT_LOAD

STREAM_CALL_DECISIONS = f"""
SELECT call_id, called_at, call_kind, user_name, allowed IS TRUE AS allowed,
       coalesce(reason, 'no_session') AS reason
FROM ({CALLS}) LEFT JOIN ({CHECKED_SESSIONS}) USING (session_id)
"""

STREAM_DENIAL_BURSTS = f"""
WITH refused AS (
  SELECT user_name, called_at,
         called_at - lag(called_at) OVER (PARTITION BY user_name ORDER BY called_at)
           > INTERVAL 30 MINUTE AS opens
  FROM ({CALLS}) JOIN ({CHECKED_SESSIONS}) USING (session_id)
  WHERE NOT allowed AND user_name IS NOT NULL
)
SELECT user_name, min(called_at) AS first_at, max(called_at) AS last_at, count(*) AS call_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY called_at) AS burst
      FROM refused)
GROUP BY user_name, burst
HAVING count(*) >= 3
"""

STREAM_HOURLY_CALLS = f"""
SELECT date_trunc('hour', called_at) AS hour_start, call_kind, count(*) AS call_count,
       count(*) FILTER (timed_out) AS timeout_count,
       count(*) FILTER (logged_at > called_at + INTERVAL 10 MINUTE) AS late_count,
       coalesce(sum(input_rows), 0)::BIGINT AS rows_handed_in, max(duration_ms) AS longest_ms
FROM ({CALLS})
GROUP BY hour_start, call_kind
"""

STREAM_OPEN_MOUNTS = """
SELECT session_id, mount_path, call_id, called_at AS mounted_at, storage_account, container,
       lake_path
FROM (SELECT *, unnest(mount_args) FROM access_calls)
WHERE call_kind IN ('mount', 'unmount') AND mount_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, mount_path
                           ORDER BY called_at DESC, call_id DESC) = 1
    AND call_kind = 'mount'
"""

STREAM_STALE_EXPORTS = f"""
SELECT e.call_id, schema_name, table_name, count(*) AS write_count,
       first(w.call_id ORDER BY w.called_at, w.call_id) AS first_write_id
FROM ({CALLS}) e JOIN ({CALLS}) w USING (schema_name, table_name)
WHERE e.call_kind = 'export' AND w.call_kind IN ('direct_write', 'bulk_write')
  AND w.called_at > e.called_at AND w.called_at <= e.called_at + INTERVAL 1 HOUR
GROUP BY e.call_id, schema_name, table_name
"""

STREAM_LAKE_LOAD = f"""
SELECT file_path, count(*) FILTER (status = 'ok') AS loaded_lines,
       count(*) FILTER (status IN ('blank', 'header')) AS skipped_lines,
       count(*) FILTER (status LIKE 'bad%') AS rejected_lines,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
       min(line_no) FILTER (status LIKE 'bad%') AS first_rejected_line
FROM ({LAKE_TEXT_LOAD})
GROUP BY file_path
"""

STREAM_UPSERT = f"""
SELECT move_id, change_id AS last_change_id, changed_at, change_kind = 'D' AS is_deleted,
       if(is_deleted, NULL, sku) AS sku, if(is_deleted, NULL, move_date) AS move_date,
       if(is_deleted, NULL, quantity) AS quantity, if(is_deleted, NULL, amount) AS amount
FROM ({LATEST_CHANGES})
"""
