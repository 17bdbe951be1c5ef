"""DuckDB SQL for the expected results of the access call log jobs."""

from weirhouse.plans.access_sql import CHECKED_SESSIONS, SESSIONS_WITH_ENVIRONMENT

CALLS = "SELECT DISTINCT * FROM access_calls"
IS_WRITE = "call_kind IN ('direct_write', 'bulk_write', 'cloud_write')"
MODES = "('overwrite', 'append', 'ignore', 'error', 'errorifexists')"

CALL_ARGUMENT_CHECKS = f"""
WITH tested AS (
  SELECT call_id, call_kind,
         sliced AND len(predicates) = 0 AS empty_predicates,
         sliced AND predicates IS NOT NULL
           AND (lower_bound IS NOT NULL OR upper_bound IS NOT NULL) AS predicates_with_bounds,
         sliced AND (lower_bound IS NULL)::INT + (upper_bound IS NULL)::INT = 1 AS half_bounds,
         sliced AND lower_bound > upper_bound AS reversed_bounds,
         sliced AND coalesce(num_partitions, 1) < 1 AS bad_partitions,
         (sliced OR call_kind = 'bulk_read')
           AND (query_text IS NULL OR query_text = '') AS no_query,
         {IS_WRITE} AND (table_name IS NULL OR table_name = '') AS no_table,
         {IS_WRITE} AND lower(save_mode) NOT IN {MODES} AS unknown_mode
  FROM (SELECT *, call_kind = 'direct_read' AS sliced FROM ({CALLS}))
)
SELECT call_id, problem, call_kind
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (call_id, call_kind)) INTO NAME problem VALUE applies)
WHERE applies
"""

COLUMN_TYPE_SPECS = f"""
SELECT call_id,
       CASE WHEN coalesce(save_mode, 'overwrite') != 'overwrite' THEN 'not_needed'
            WHEN len(names) = 0 THEN 'no_columns'
            WHEN len(kinds) = 0 THEN 'no_types'
            WHEN list_count(names) < len(names) OR list_count(kinds) < len(kinds) THEN 'null_entry'
            WHEN len(kinds) < len(names) THEN 'too_few_types'
            WHEN len(kinds) > len(names) THEN 'surplus_types' ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'surplus_types') THEN
         array_to_string([upper(names[i]) || ' ' || kinds[i]
                          FOR i IN range(1, len(names) + 1)], ',')
       END AS type_spec
FROM (SELECT *, coalesce(column_names, []) AS names, coalesce(column_types, []) AS kinds
      FROM ({CALLS}) WHERE call_kind = 'direct_write')
"""

CLOUD_CALL_OPTIONS = f"""
SELECT call_id, coalesce(role_name, acting_group) AS role_name,
       if(call_kind = 'cloud_read', coalesce(schema_name, ''), schema_name) AS schema_name,
       CASE WHEN call_kind = 'cloud_write' THEN if(table_name IS NULL, 'invalid', 'table')
            WHEN table_name IS NOT NULL AND query_text IS NULL THEN 'table'
            WHEN table_name IS NULL AND query_text IS NOT NULL THEN 'query'
            ELSE 'invalid' END AS subject_kind,
       CASE subject_kind WHEN 'table' THEN table_name WHEN 'query' THEN query_text END AS subject,
       if(call_kind = 'cloud_write', coalesce(save_mode, 'overwrite'), NULL) AS save_mode
FROM ({CALLS}) LEFT JOIN ({SESSIONS_WITH_ENVIRONMENT}) USING (session_id)
WHERE call_kind IN ('cloud_read', 'cloud_write')
"""

VALIDATED_MOUNTS = f"""
SELECT *,
       CASE WHEN resource_group = 'rg-uat' AND NOT starts_with(mount_path, '/mnt/APP/')
              THEN 'bad_path'
            WHEN allowed IS NOT TRUE THEN 'denied'
            WHEN storage_account IS NULL OR container IS NULL OR lake_path IS NULL THEN 'incomplete'
            ELSE 'mounted' END AS status
FROM (SELECT *, unnest(mount_args) FROM ({CALLS})) LEFT JOIN ({CHECKED_SESSIONS}) USING (session_id)
"""

# Mount points can end in an arbitrary suffix, so only the prefix is returned for each request.
MOUNT_SOURCES_AND_PREFIXES = f"""
SELECT call_id, status,
       CASE WHEN status = 'mounted' THEN
         'abfss://' || container || '@' || storage_account || '.dfs.lake.example/' || lake_path
       END AS source_uri,
       CASE WHEN status = 'mounted' THEN coalesce(mount_path, '/mnt/APP/' ||
         strftime(timezone('Europe/Madrid', timezone('UTC', called_at)), '%Y%m%d%H%M%S'))
       END AS mount_prefix
FROM ({VALIDATED_MOUNTS}) WHERE call_kind = 'mount'
"""

CROSS_ENVIRONMENT_MOUNTS = f"""
SELECT user_name, environment, upper(storage_account[5:]) AS mounted_environment,
       count(*) AS mount_count, count(DISTINCT (container, lake_path)) AS folder_count,
       max(called_at) AS last_mounted_at
FROM ({VALIDATED_MOUNTS})
WHERE call_kind = 'mount' AND status = 'mounted' AND storage_account != 'lake' || lower(environment)
  AND storage_account IN ('lakeuat', 'lakenft', 'lakepro')
GROUP BY 1, 2, 3
"""

MOUNT_LIFETIMES = f"""
SELECT call_id, resource_group, mount_path, called_at AS mounted_at,
       lead(called_at) OVER events AS ended_at,
       CASE lead(call_kind) OVER events WHEN 'mount' THEN 'replaced'
            WHEN 'unmount' THEN 'unmounted' ELSE 'open' END AS ending
FROM ({VALIDATED_MOUNTS})
WHERE mount_path IS NOT NULL AND resource_group IS NOT NULL
  AND (call_kind = 'mount' AND status = 'mounted' OR call_kind = 'unmount' AND allowed)
WINDOW events AS (PARTITION BY resource_group, mount_path ORDER BY called_at, call_id)
QUALIFY call_kind = 'mount'
"""

DAILY_ACCESS_REPORT = f"""
SELECT called_at::DATE AS call_day, coalesce(environment, 'OTHER') AS environment, call_kind,
       count(*) AS call_count, count(*) FILTER (allowed IS NOT TRUE) AS denied_count,
       denied_count / call_count AS denied_share, count(DISTINCT user_name) AS user_count
FROM ({CALLS}) LEFT JOIN ({CHECKED_SESSIONS}) USING (session_id)
GROUP BY 1, 2, 3
"""

EXPECTED_TABLE_SIZES = f"""
WITH writes AS (
  SELECT if(call_kind = 'cloud_write', 'second', 'first') AS warehouse, schema_name, table_name,
         called_at, input_rows, coalesce(lower(save_mode), 'overwrite') AS mode,
         row_number() OVER (PARTITION BY warehouse, schema_name, table_name
                            ORDER BY called_at, call_id) AS turn
  FROM ({CALLS})
  WHERE {IS_WRITE} AND schema_name IS NOT NULL AND table_name IS NOT NULL
    AND timed_out IS NOT TRUE AND mode IN {MODES}
), marked AS (
  SELECT *, max(turn) FILTER (turn = 1 OR mode = 'overwrite')
              OVER (PARTITION BY warehouse, schema_name, table_name) AS last_reset,
         turn = last_reset OR turn > last_reset AND mode = 'append' AS counts
  FROM writes
)
SELECT warehouse, schema_name, table_name,
       if(bool_or(counts AND input_rows IS NULL), NULL, sum(input_rows) FILTER (counts))::BIGINT
         AS expected_rows,
       count(*) FILTER (turn > 1 AND mode NOT IN ('overwrite', 'append')) AS skipped_calls,
       max(called_at) FILTER (turn = last_reset) AS last_reset_at
FROM marked
GROUP BY warehouse, schema_name, table_name
"""

TIMED_CALLS = f"""
SELECT *, if(call_kind IN ('cloud_read', 'cloud_write'), 'second', 'first') AS warehouse,
       called_at + to_milliseconds(duration_ms) AS ended_at
FROM ({CALLS}) WHERE duration_ms > 0
"""

OVERLAPPING_WRITES = f"""
WITH writes AS (SELECT * FROM ({TIMED_CALLS}) WHERE {IS_WRITE})
SELECT w.call_id, warehouse, schema_name, table_name, earlier.call_id AS running_call_id,
       w.called_at AS overlap_start, least(w.ended_at, earlier.ended_at) AS overlap_end
FROM writes w JOIN writes earlier USING (warehouse, schema_name, table_name)
WHERE (earlier.called_at, earlier.call_id) < (w.called_at, w.call_id)
  AND earlier.ended_at > w.called_at
QUALIFY row_number() OVER (PARTITION BY w.call_id
                           ORDER BY earlier.ended_at DESC, earlier.call_id DESC) = 1
"""

PEAK_CONNECTIONS = f"""
WITH transfers AS (
  SELECT *, greatest(1, CASE WHEN call_kind != 'direct_read' THEN 1
                             WHEN predicates IS NOT NULL THEN len(predicates)
                             WHEN lower_bound < upper_bound
                               THEN least(num_partitions, upper_bound::HUGEINT - lower_bound)
                                    * (num_partitions IS NOT NULL)::INT END) AS held
  FROM ({TIMED_CALLS})
  WHERE {IS_WRITE} OR call_kind IN ('direct_read', 'bulk_read', 'cloud_read', 'export')
), starts AS (
  SELECT warehouse, t.called_at, sum(running.held) AS level
  FROM transfers t JOIN transfers running USING (warehouse)
  WHERE running.called_at <= t.called_at AND running.ended_at > t.called_at
  GROUP BY warehouse, t.call_id, t.called_at
)
SELECT warehouse, called_at::DATE AS call_day, count(*) AS call_count,
       max(level)::BIGINT AS peak_connections,
       first(called_at ORDER BY level DESC, called_at) AS peak_at
FROM starts
GROUP BY warehouse, call_day
"""

EXACT_SCHEMA_USERS = """
SELECT schema_name, period, count(DISTINCT user_name) AS user_count
FROM (SELECT schema_name, user_name, unnest([strftime(called_at, '%Y-%m'), 'all']) AS period
      FROM access_calls JOIN access_sessions USING (session_id))
WHERE schema_name IS NOT NULL AND user_name IS NOT NULL
GROUP BY schema_name, period
"""

_TABLE_REFS = r"""regexp_extract_all(replace(replace(query_text, '[', ''), ']', ''),
                                   '\b(?i:from|join)[ \t\r\n]+(\w+\.\w+)', 1)"""

QUERY_TABLE_REFS = f"""
SELECT call_id, lower(split_part(mention, '.', 1)) AS schema_name,
       lower(split_part(mention, '.', 2)) AS table_name, count(*) AS mention_count
FROM (SELECT call_id, unnest({_TABLE_REFS}) AS mention FROM ({CALLS}))
GROUP BY 1, 2, 3
"""

REFERENCED_TABLES = """
SELECT lower(schema_name || '.' || object_name) AS table_ref, min(object_id) AS object_id,
       first(schema_id ORDER BY object_id) AS schema_id,
       first(owner_id ORDER BY object_id) AS owner_id
FROM db_objects JOIN db_schemas USING (schema_id)
GROUP BY 1
"""

PREDICATE_COVERAGE = rf"""
WITH reads AS (
  SELECT call_id, predicates, list_distinct([lower(name) FOR name IN {_TABLE_REFS}]) AS named
  FROM ({CALLS}) WHERE call_kind = 'direct_read' AND predicates IS NOT NULL
), tests AS (
  SELECT call_id, slice_no, choice_no, trim(text) AS test,
         regexp_extract(test, '^site_no *([<>]=?|=) *([-+]?\d+)$', 1) AS sign,
         try_cast(regexp_extract(test, '[-+]?\d+$') AS DOUBLE) AS bound
  FROM reads, unnest(predicates) WITH ORDINALITY AS p (predicate, slice_no),
       unnest(string_split(
         regexp_replace(lower(coalesce(predicate, '')), 'between (\S+) and',
                        '>= \1 and site_no <=', 'g'),
         ' or ')) WITH ORDINALITY AS c (choice, choice_no),
       unnest(string_split(choice, ' and ')) AS t (text)
), judged AS (
  SELECT call_id, table_ref, object_id,
         CASE WHEN call_id IN (
                SELECT call_id FROM tests
                WHERE sign = '' AND test NOT IN ('site_no is null', 'site_no is not null', '1 = 1')
              ) THEN 'unrecognised'
              WHEN object_id IS NULL THEN 'unknown_table' ELSE 'checked' END AS status
  FROM (SELECT call_id, unnest(if(len(named) > 0, named, [NULL])) AS table_ref FROM reads)
  LEFT JOIN ({REFERENCED_TABLES}) USING (table_ref)
), choices AS (
  SELECT call_id, table_ref, status, site_no, coalesce(moves, 0) AS moves, slice_no,
         bool_and(CASE sign WHEN '<' THEN site_no < bound WHEN '<=' THEN site_no <= bound
                            WHEN '>' THEN site_no > bound WHEN '>=' THEN site_no >= bound
                            WHEN '=' THEN site_no = bound
                            ELSE test = '1 = 1' OR (test = 'site_no is null') = (site_no IS NULL)
                  END IS TRUE) AS met
  FROM judged
  LEFT JOIN (SELECT object_id, site_no, count(*) AS moves FROM stock_moves GROUP BY 1, 2)
    USING (object_id)
  LEFT JOIN tests USING (call_id)
  WHERE status = 'checked'
  GROUP BY call_id, table_ref, status, site_no, moves, slice_no, choice_no
), sites AS (
  SELECT call_id, table_ref, status, moves, count(DISTINCT slice_no) FILTER (met) AS times
  FROM choices GROUP BY call_id, table_ref, status, site_no, moves
)
SELECT call_id, table_ref, status, sum(moves)::BIGINT AS table_rows,
       sum(if(times = 0, moves, 0))::BIGINT AS lost_rows,
       sum(greatest(times - 1, 0) * moves)::BIGINT AS surplus_rows
FROM sites GROUP BY call_id, table_ref, status
UNION ALL SELECT call_id, table_ref, status, NULL, NULL, NULL FROM judged WHERE status != 'checked'
"""

LINEAGE_EDGES = f"""
SELECT DISTINCT mention.schema_name || '.' || mention.table_name AS source,
       lower(w.schema_name || '.' || w.table_name) AS target
FROM (SELECT *, last_value(if(query_text IS NULL, NULL, call_id) IGNORE NULLS) OVER (
                  PARTITION BY session_id ORDER BY called_at, call_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS query_id
      FROM ({CALLS})) w
JOIN ({QUERY_TABLE_REFS}) mention ON mention.call_id = query_id
WHERE {IS_WRITE} AND target IS NOT NULL
"""

DOWNSTREAM_TABLES = f"""
WITH RECURSIVE feeds AS MATERIALIZED ({LINEAGE_EDGES}),
fed (table_ref, hops, fed_by) USING KEY (table_ref) AS (
  SELECT 'core.stock_ledger', 0, NULL::VARCHAR
  UNION ALL
  SELECT target, min(hops) + 1, min(source) FROM fed JOIN feeds ON source = table_ref
  WHERE NOT EXISTS (SELECT 1 FROM recurring.fed known WHERE known.table_ref = target)
  GROUP BY target
)
SELECT * FROM fed WHERE hops > 0
"""

TABLE_FAMILIES = f"""
WITH RECURSIVE feeds AS MATERIALIZED ({LINEAGE_EDGES}),
ties AS (SELECT source, target FROM feeds UNION SELECT target, source FROM feeds),
labelled (table_ref, family_id) USING KEY (table_ref) AS (
  SELECT DISTINCT source, source FROM ties
  UNION ALL
  SELECT target, min(labelled.family_id)
  FROM labelled
  JOIN ties ON source = labelled.table_ref
  JOIN recurring.labelled known ON known.table_ref = target
  WHERE labelled.family_id < known.family_id
  GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM labelled
"""
