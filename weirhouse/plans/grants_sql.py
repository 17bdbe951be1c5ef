"""Reference DuckDB SQL for the expected results of the permission jobs."""

from weirhouse.plans.access_sql import (
    APPLICATION_NAME,
    GROUP_USERS,
    LOGIN_NAME,
    MANAGED_GROUPS,
    SESSIONS_WITH_ENVIRONMENT,
)
from weirhouse.plans.activity_sql import QUERY_TABLE_REFS, REFERENCED_TABLES

GRANTS_RESOLVED = """
SELECT perm_class, major_id, column_no, grantee_principal_id, grantor_principal_id,
       permission_name, class_desc, state_desc,
       CASE perm_class
         WHEN 0 THEN 'DWH'
         WHEN 1 THEN (SELECT object_name FROM db_objects WHERE object_id = major_id)
         WHEN 3 THEN (SELECT schema_name FROM db_schemas WHERE schema_id = major_id)
       END AS object_name,
       principal_name AS grantee_name
FROM db_permissions LEFT JOIN db_principals ON principal_id = grantee_principal_id
"""

QUALIFYING_GRANTS = """
SELECT principal_id, principal_name, schema_id, schema_name, permission_name
FROM db_permissions
JOIN db_principals ON principal_id = grantee_principal_id
JOIN db_schemas ON schema_id = major_id
WHERE perm_class = 3 AND class_desc = 'SCHEMA' AND state_desc = 'GRANT'
  AND permission_name IN ('SELECT', 'CONTROL')
"""

SCHEMA_GRANTS = f"""
SELECT principal_name, schema_name, count(*) AS grant_count,
       bool_or(permission_name = 'CONTROL') AS has_control
FROM ({QUALIFYING_GRANTS})
GROUP BY principal_name, schema_name
"""

GRANTED_SCHEMA_LISTS = f"""
SELECT p.principal_name, string_agg(schema_name, ',' ORDER BY schema_name) AS schema_list,
       count(schema_name) AS entry_count
FROM db_principals p LEFT JOIN ({QUALIFYING_GRANTS}) USING (principal_id)
GROUP BY principal_id, p.principal_name
"""

GRANT_DENY_CONFLICTS = f"""
SELECT principal_name, schema_name, bool_or(perm_class = 3) AS schema_denied,
       count(DISTINCT object_id) AS denied_objects, min(object_name) AS first_object
FROM db_permissions denial
LEFT JOIN db_objects o ON perm_class = 1 AND object_id = major_id
JOIN ({QUALIFYING_GRANTS}) opened
  ON principal_id = grantee_principal_id
 AND opened.schema_id = if(perm_class = 3, major_id, o.schema_id)
WHERE state_desc = 'DENY' AND denial.permission_name IN ('SELECT', 'CONTROL')
GROUP BY principal_name, schema_name
"""

ORPHANED_PERMISSIONS = """
SELECT *, 'grantee' AS missing FROM db_permissions
WHERE grantee_principal_id NOT IN (SELECT principal_id FROM db_principals)
UNION ALL SELECT *, 'grantor' FROM db_permissions
WHERE grantor_principal_id NOT IN (SELECT principal_id FROM db_principals)
UNION ALL SELECT *, 'subject' FROM db_permissions
WHERE perm_class = 1 AND major_id NOT IN (SELECT object_id FROM db_objects)
   OR perm_class = 3 AND major_id NOT IN (SELECT schema_id FROM db_schemas)
   OR perm_class = 4 AND major_id NOT IN (SELECT principal_id FROM db_principals)
"""

READ_ENTITLEMENTS = f"""
WITH RECURSIVE holders (principal_id, holder_id) AS (
  SELECT principal_id, principal_id FROM db_principals
  UNION
  SELECT principal_id, role_principal_id
  FROM holders JOIN db_role_members ON member_principal_id = holder_id
  WHERE role_principal_id IN (SELECT principal_id FROM db_principals)
), queried AS (
  SELECT acting_group, mention.schema_name || '.' || mention.table_name AS table_ref,
         count(DISTINCT call_id) AS call_count, max(called_at) AS last_read_at
  FROM access_calls
  JOIN ({SESSIONS_WITH_ENVIRONMENT}) USING (session_id)
  JOIN ({QUERY_TABLE_REFS}) mention USING (call_id)
  WHERE call_kind IN ('direct_read', 'bulk_read')
  GROUP BY 1, 2
)
SELECT acting_group, table_ref, call_count, last_read_at,
       CASE WHEN principal_id IS NULL THEN 'unknown_principal'
            WHEN object_id IS NULL THEN 'unknown_table'
            WHEN acting_group = 'dbo' OR principal_id = owner_id THEN 'owner'
            WHEN bool_or(state_desc = 'DENY' AND column_no = 0) THEN 'denied'
            WHEN bool_or(state_desc LIKE 'GRANT%' AND column_no = 0)
             AND NOT bool_or(state_desc = 'DENY') THEN 'granted'
            WHEN bool_or(state_desc LIKE 'GRANT%') THEN 'some_columns'
            ELSE 'not_granted' END AS entitlement
FROM queried
LEFT JOIN (SELECT principal_name, min(principal_id) AS principal_id FROM db_principals GROUP BY 1)
  ON principal_name = acting_group
LEFT JOIN ({REFERENCED_TABLES}) USING (table_ref)
LEFT JOIN holders USING (principal_id)
LEFT JOIN db_permissions
  ON grantee_principal_id = holder_id AND permission_name IN ('SELECT', 'CONTROL')
 AND major_id = CASE perm_class WHEN 0 THEN 0 WHEN 1 THEN object_id WHEN 3 THEN schema_id END
GROUP BY acting_group, table_ref, call_count, last_read_at, principal_id, object_id, owner_id
"""

GRANT_CHAINS = """
WITH RECURSIVE links AS (
  SELECT major_id AS schema_id, permission_name, grantor_principal_id AS giver,
         grantee_principal_id AS taker, state_desc = 'GRANT_WITH_GRANT_OPTION' AS passes_on
  FROM db_permissions
  WHERE perm_class = 3 AND state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')
), givers (schema_id, permission_name, giver, steps)
  USING KEY (schema_id, permission_name, giver) AS (
  SELECT DISTINCT schema_id, permission_name, giver, 0 FROM links
  WHERE giver IN (SELECT principal_id FROM db_principals WHERE principal_name = 'dbo')
  UNION ALL
  SELECT DISTINCT schema_id, permission_name, taker, steps + 1
  FROM givers JOIN links USING (schema_id, permission_name, giver)
  WHERE passes_on AND NOT EXISTS (
    SELECT 1 FROM recurring.givers known
    WHERE known.schema_id = links.schema_id AND known.permission_name = links.permission_name
      AND known.giver = taker)
)
SELECT schema_id, permission_name, taker AS grantee_principal_id, min(steps) + 1 AS chain_length,
       count(DISTINCT giver) AS grantor_count
FROM links LEFT JOIN givers USING (schema_id, permission_name, giver)
GROUP BY schema_id, permission_name, taker
"""

USER_SCHEMA_ACCESS = f"""
SELECT mail, schema_name, count(DISTINCT group_name) AS group_count, min(group_name) AS first_group
FROM ({MANAGED_GROUPS})
JOIN ({GROUP_USERS}) USING (group_id)
JOIN ({SCHEMA_GRANTS}) ON principal_name = group_name
WHERE group_name != 'APP_ADMIN'
GROUP BY mail, schema_name
"""

UNUSED_SCHEMA_GRANTS = f"""
WITH uses AS (
  SELECT acting_group, called_at, unnest([lower(c.schema_name), mention.schema_name]) AS used
  FROM access_calls c
  JOIN ({SESSIONS_WITH_ENVIRONMENT}) USING (session_id)
  LEFT JOIN ({QUERY_TABLE_REFS}) mention USING (call_id)
  WHERE call_kind NOT IN ('cloud_read', 'cloud_write')
)
SELECT principal_name, schema_name, max(called_at) AS last_used_at
FROM ({SCHEMA_GRANTS})
LEFT JOIN uses ON acting_group = principal_name AND used = lower(schema_name)
WHERE starts_with(principal_name, 'APP')
GROUP BY principal_name, schema_name
HAVING last_used_at IS NULL OR last_used_at < '2024-10-01'
"""

PARTIAL_NAME_EXPORTS = f"""
SELECT acting_group, c.schema_name, count(DISTINCT call_id) AS call_count,
       min(g.schema_name) AS first_match
FROM access_calls c
JOIN ({SESSIONS_WITH_ENVIRONMENT}) USING (session_id)
JOIN ({SCHEMA_GRANTS}) g ON principal_name = acting_group AND contains(g.schema_name, c.schema_name)
WHERE call_kind = 'export'
GROUP BY acting_group, c.schema_name
HAVING NOT bool_or(g.schema_name = c.schema_name)
"""

GROUP_SETUP_GAPS = f"""
WITH managed AS (
  SELECT entry_id AS group_id, display_name, string_split(lower(display_name), '_') AS pieces
  FROM directory_entries WHERE entry_type = 'group' AND starts_with(display_name, 'APP')
)
SELECT group_id, 'shadowed' AS gap, display_name FROM managed
WHERE group_id NOT IN (SELECT group_id FROM ({MANAGED_GROUPS}))
UNION ALL SELECT group_id, 'no_application', display_name FROM managed
WHERE NOT EXISTS (SELECT 1 FROM directory_entries e
                  WHERE entry_type = 'servicePrincipal' AND e.display_name = {APPLICATION_NAME})
UNION ALL SELECT group_id, 'no_login', display_name FROM managed
WHERE {LOGIN_NAME} NOT IN (SELECT principal_name FROM db_principals)
UNION ALL SELECT group_id, 'no_principal', display_name FROM managed
WHERE display_name NOT IN (SELECT principal_name FROM db_principals)
UNION ALL SELECT group_id, 'no_schema_grant', display_name FROM managed
WHERE display_name NOT IN (SELECT principal_name FROM ({SCHEMA_GRANTS}))
"""
