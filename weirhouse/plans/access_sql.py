"""DuckDB SQL for the expected results of the session, group and membership jobs."""

ADMIN_EMAILS = """
SELECT mail FROM group_members
WHERE group_id = '00000000-0000-4000-8000-000000000001' AND mail IS NOT NULL
"""

MANAGED_GROUPS = """
SELECT display_name AS group_name, min(entry_id) AS group_id, count(*) AS match_count
FROM directory_entries
WHERE entry_type = 'group' AND starts_with(display_name, 'APP')
GROUP BY display_name
"""

GROUP_USERS = """
SELECT group_id, mail, 'direct' AS via FROM group_members
WHERE member_type = 'user' AND mail IS NOT NULL
UNION
SELECT parent.group_id, child.mail, 'nested'
FROM group_members parent JOIN group_members child ON child.group_id = parent.member_id
WHERE parent.member_type = 'group' AND child.member_type = 'user' AND child.mail IS NOT NULL
"""

SESSIONS_WITH_ENVIRONMENT = """
SELECT *,
       CASE resource_group WHEN 'rg-uat' THEN 'UAT' WHEN 'rg-nft' THEN 'NFT'
                           WHEN 'rg-pro' THEN 'PRO' END AS environment,
       CASE resource_group WHEN 'rg-uat' THEN group_name WHEN 'rg-nft' THEN 'APP_ADMIN_NFT'
                           ELSE 'APP_ADMIN_PRO' END AS acting_group,
       CASE WHEN json_valid(context_json) THEN context_json END AS context
FROM access_sessions
"""

# Both expressions expect a list column ``pieces``: the lowercase group name split on underscores.
LOGIN_NAME = "pieces[1] || 'sp' || coalesce(array_to_string(pieces[2:], ''), '')"
APPLICATION_NAME = (
    "pieces[1] || '_sp_' || coalesce(array_to_string(pieces[2:], '_'), '')"
)

CONNECTION_SETUP = f"""
WITH named AS (
  SELECT *, string_split(lower(if(environment = 'UAT', group_name, 'APP_ADMIN')), '_') AS pieces
  FROM ({SESSIONS_WITH_ENVIRONMENT})
), applications AS (
  SELECT display_name, app_id FROM directory_entries
  WHERE entry_type = 'servicePrincipal' AND starts_with(display_name, 'app')
  QUALIFY row_number() OVER (PARTITION BY display_name ORDER BY entry_id) = 1
)
SELECT session_id, environment, 'lake' || lower(environment) AS storage_account, acting_group,
       {LOGIN_NAME} AS login_name, group_id, app_id,
       CASE WHEN environment IS NULL THEN 'no_environment' WHEN group_id IS NULL THEN 'no_group'
            WHEN app_id IS NULL THEN 'no_application' ELSE 'ok' END AS status
FROM named
LEFT JOIN ({MANAGED_GROUPS}) USING (group_name)
LEFT JOIN applications ON display_name = {APPLICATION_NAME}
"""

CHECKED_SESSIONS = f"""
WITH users AS ({GROUP_USERS}), reasoned AS (
  SELECT s.*,
    CASE WHEN g.group_id IS NULL THEN 'no_group'
         WHEN pre_authorized THEN 'pre_authorized'
         WHEN s.group_name = 'APP_ADMIN' AND resource_group = 'rg-uat' THEN 'admin_in_uat'
         WHEN direct.mail IS NOT NULL THEN 'direct'
         WHEN below.mail IS NOT NULL THEN 'nested'
         WHEN user_name IN ({ADMIN_EMAILS}) THEN 'admin'
         WHEN user_name IN ('svc-runner', 'svc-batch@corp.example')
          AND json_extract_string(context, '$.tags.jobType') IN ('EPHEMERAL', 'WORKFLOW') THEN 'job'
         ELSE 'not_member' END AS reason
  FROM ({SESSIONS_WITH_ENVIRONMENT}) s
  LEFT JOIN ({MANAGED_GROUPS}) g ON g.group_name = s.group_name
  LEFT JOIN users direct
    ON direct.via = 'direct' AND direct.group_id = g.group_id AND direct.mail = user_name
  LEFT JOIN users below
    ON below.via = 'nested' AND below.group_id = g.group_id AND below.mail = user_name
)
SELECT *, reason NOT IN ('no_group', 'admin_in_uat', 'not_member') AS allowed FROM reasoned
"""

ACCESS_CHECK = f"SELECT session_id, allowed, reason FROM ({CHECKED_SESSIONS})"

ANALYST_IS_ADMITTED = f"""EXISTS (
  SELECT 1 FROM ({MANAGED_GROUPS}) g
  WHERE group_name = 'APP_CORE' AND 'zeli.gomru@corp.example' IN (
    SELECT mail FROM ({GROUP_USERS}) u WHERE u.group_id = g.group_id UNION {ADMIN_EMAILS}))"""

SESSION_TAGS = f"""
SELECT session_id, tag.key AS tag_name, json_extract_string(tag.value, '$') AS tag_value
FROM ({SESSIONS_WITH_ENVIRONMENT}), json_each(context, '$.tags') tag
WHERE json_type(context, '$.tags') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY session_id, tag.key ORDER BY tag.id DESC) = 1
"""

GROUP_LOOKUP = f"""
SELECT group_name, session_count, coalesce(match_count, 0) AS match_count, group_id,
       CASE coalesce(match_count, 0) WHEN 0 THEN 'missing' WHEN 1 THEN 'found'
            ELSE 'ambiguous' END AS status,
       (SELECT count(*) FROM directory_entries
        WHERE entry_type = 'group'
          AND lower(trim(display_name, ' ')) = lower(trim(group_name, ' '))) AS loose_count
FROM (SELECT group_name, count(*) AS session_count FROM access_sessions
      WHERE group_name IS NOT NULL GROUP BY group_name)
LEFT JOIN ({MANAGED_GROUPS}) USING (group_name)
"""

EFFECTIVE_MEMBERS = f"""
WITH all_groups AS (SELECT entry_id AS group_id FROM directory_entries WHERE entry_type = 'group')
SELECT group_id, mail, arg_min(via, list_position(['direct', 'nested', 'admin'], via)) AS via
FROM (SELECT * FROM all_groups JOIN ({GROUP_USERS}) USING (group_id)
      UNION ALL
      SELECT group_id, unnest((SELECT list(mail) FROM ({ADMIN_EMAILS}))), 'admin' FROM all_groups)
GROUP BY group_id, mail
"""

READABLE_PAGES = """
SELECT page_id, group_id, fetched_at, page_no, json_extract(body, '$.value[*]') AS items,
       coalesce(json_type(body, '$."@odata.nextLink"'), 'NULL') != 'NULL' AS has_next
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body_json) THEN body_json END AS body
      FROM member_pages WHERE http_status = 200)
WHERE json_type(body, '$.value') = 'ARRAY'
"""

LISTED_MEMBERS = f"""
SELECT page_id, item_no::INT AS item_no, group_id, fetched_at,
       json_extract_string(item, '$.id') AS member_id,
       string_split(json_extract_string(item, '$."@odata.type"'), '.')[-1] AS member_type,
       json_extract_string(item, '$.mail') AS mail, has_next
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
      FROM ({READABLE_PAGES}))
"""

MEMBER_PAGES_FLATTEN = f"SELECT * EXCLUDE (fetched_at) FROM ({LISTED_MEMBERS})"

MEMBERSHIP_REFRESH = f"""
WITH pages AS ({READABLE_PAGES}), chosen AS (
  SELECT group_id, max(fetched_at) AS fetched_at FROM pages closing
  WHERE NOT has_next AND page_no >= 1 AND page_no = (
    SELECT count(DISTINCT page_no) FROM pages
    WHERE group_id = closing.group_id AND fetched_at = closing.fetched_at
      AND page_no BETWEEN 1 AND closing.page_no)
  GROUP BY group_id
)
SELECT group_id, member_id, member_type, mail, fetched_at AS refreshed_at
FROM ({LISTED_MEMBERS}) JOIN chosen USING (group_id, fetched_at)
WHERE member_id IS NOT NULL AND member_type IS NOT NULL
UNION
SELECT group_id, member_id, member_type, mail, NULL FROM group_members
WHERE group_id NOT IN (SELECT group_id FROM chosen)
"""

ACCESS_CHANGES = f"""
WITH refreshed AS ({MEMBERSHIP_REFRESH}),
     earlier AS ({EFFECTIVE_MEMBERS}),
     later AS ({EFFECTIVE_MEMBERS.replace("group_members", "refreshed")})
SELECT group_id, mail, if(earlier.via IS NULL, 'gained', 'lost') AS direction,
       coalesce(earlier.via, later.via) AS via
FROM earlier FULL JOIN later USING (group_id, mail)
WHERE earlier.via IS NULL OR later.via IS NULL
"""

DORMANT_MEMBERS = f"""
SELECT * FROM (
  SELECT group_name, mail,
         (SELECT max(opened_at) FROM access_sessions s
          WHERE user_name = mail AND s.group_name = m.group_name) AS last_used_at,
         (SELECT max(opened_at) FROM access_sessions WHERE user_name = mail) AS last_seen_at
  FROM (SELECT * FROM ({MANAGED_GROUPS}) JOIN ({GROUP_USERS}) USING (group_id)) m
  WHERE via = 'direct')
WHERE last_used_at IS NULL OR last_used_at < '2024-10-01'
"""

ELEVATED_USERS = f"""
SELECT user_name, resource_group, count(DISTINCT session_id) AS session_count,
       count(DISTINCT call_id) AS write_calls,
       count(DISTINCT (schema_name, table_name))
         FILTER (schema_name IS NOT NULL AND table_name IS NOT NULL) AS tables_written,
       max(called_at) AS last_write_at
FROM ({CHECKED_SESSIONS})
LEFT JOIN (SELECT * FROM access_calls
           WHERE call_kind IN ('direct_write', 'bulk_write', 'cloud_write')) USING (session_id)
WHERE resource_group IN ('rg-nft', 'rg-pro') AND reason IN ('direct', 'nested')
  AND user_name NOT IN ({ADMIN_EMAILS})
GROUP BY user_name, resource_group
"""

NESTED_GROUP_CLOSURE = """
WITH RECURSIVE steps AS (
  SELECT DISTINCT group_id, member_id FROM group_members WHERE member_type = 'group'
), reach (group_id, descendant_id, depth) USING KEY (group_id, descendant_id) AS (
  SELECT group_id, member_id, 1 FROM steps
  UNION ALL
  SELECT DISTINCT reach.group_id, member_id, depth + 1
  FROM reach JOIN steps ON steps.group_id = reach.descendant_id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach known
                    WHERE known.group_id = reach.group_id AND known.descendant_id = member_id)
)
SELECT * FROM reach
"""

REFUSAL_CAUSES = f"""
WITH refused AS (
  SELECT user_name, group_name, reason, count(*) AS session_count, max(opened_at) AS last_refused_at
  FROM ({CHECKED_SESSIONS}) WHERE NOT allowed
  GROUP BY user_name, group_name, reason
), listed AS (
  SELECT below.group_id, lower(trim(mail, ' ')) AS loose_mail, min(depth) AS depth
  FROM (SELECT * FROM ({NESTED_GROUP_CLOSURE})
        UNION SELECT group_id, group_id, 0 FROM group_members) below
  JOIN group_members users ON users.group_id = descendant_id AND member_type = 'user'
  GROUP BY 1, 2
)
SELECT user_name, group_name,
       CASE WHEN reason = 'no_group' AND lower(trim(group_name, ' ')) IN (
                   SELECT lower(trim(group_name, ' ')) FROM ({MANAGED_GROUPS}))
              THEN 'misspelt_group'
            WHEN reason != 'not_member' THEN reason
            WHEN user_name IS NULL THEN 'no_user'
            WHEN user_name IN ('svc-runner', 'svc-batch@corp.example') THEN 'service_outside_job'
            WHEN depth < 2 THEN 'misspelt_user'
            WHEN depth >= 2 THEN 'nested_too_deep' ELSE 'not_member' END AS cause,
       session_count, last_refused_at
FROM refused
LEFT JOIN ({MANAGED_GROUPS}) g USING (group_name)
LEFT JOIN listed ON listed.group_id = g.group_id AND loose_mail = lower(trim(user_name, ' '))
"""

DEEP_MEMBERS = f"""
SELECT below.group_id, mail, depth, descendant_id AS via_group
FROM (SELECT * FROM ({NESTED_GROUP_CLOSURE})
      UNION SELECT group_id, group_id, 0 FROM group_members) below
JOIN group_members listed ON listed.group_id = descendant_id
WHERE member_type = 'user' AND mail IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY below.group_id, mail ORDER BY depth, descendant_id) = 1
    AND depth >= 2
"""

GROUP_CYCLES = f"""
WITH reach AS ({NESTED_GROUP_CLOSURE})
SELECT there.group_id, min(there.descendant_id) AS loop_id, count(*) AS loop_size
FROM reach there
JOIN reach back ON back.group_id = there.descendant_id AND back.descendant_id = there.group_id
GROUP BY there.group_id
"""

SIMILAR_GROUPS = """
WITH users AS (
  SELECT *, count(*) OVER (PARTITION BY group_id) AS size
  FROM (SELECT DISTINCT group_id, member_id FROM group_members WHERE member_type = 'user')
  QUALIFY size >= 5
)
SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM users a JOIN users b ON a.member_id = b.member_id AND a.group_id < b.group_id
GROUP BY a.group_id, b.group_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
