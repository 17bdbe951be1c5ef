"""Reference DuckDB SQL for the expected results of the warehouse read jobs."""

from weirhouse.plans.access_sql import ANALYST_IS_ADMITTED
from weirhouse.plans.grants_sql import QUALIFYING_GRANTS

MOVES = "SELECT DISTINCT * FROM stock_moves"

READ_QUERY = f"""
SELECT schema_name, date_trunc('month', booked_at)::DATE AS month_start, count(*) AS move_count,
       count(DISTINCT site_no) AS site_count, sum(amount) AS amount_total
FROM stock_moves JOIN db_objects USING (object_id) JOIN db_schemas USING (schema_id)
WHERE {ANALYST_IS_ADMITTED}
GROUP BY schema_name, month_start
"""

READ_BY_PREDICATES = """
WITH moves AS (SELECT move_id, move_date, sku, amount FROM stock_moves)
SELECT 1 AS slice_no, * FROM moves WHERE move_date < '2024-01-01'
UNION ALL SELECT 2, * FROM moves WHERE move_date BETWEEN '2023-10-01' AND '2024-06-30'
UNION ALL SELECT 3, * FROM moves WHERE move_date >= '2024-08-01'
"""

READ_BY_RANGE = """
SELECT least(greatest((coalesce(site_no::BIGINT, 0) - 100) // 30, 0), 7)::INT AS slice_no,
       move_id, site_no, quantity, amount
FROM stock_moves
"""

READ_STAGED = """
SELECT move_id, move_kind, move_date, booked_at, amount, note FROM stock_moves
WHERE move_kind IS NULL OR move_kind != 'TRANSFER'
"""

READ_BOUND_PARAMETERS = """
WITH moves AS (SELECT move_id, move_date, note FROM stock_moves)
SELECT 1 AS run_no, * FROM moves WHERE move_date BETWEEN '2024-03-01' AND '2024-03-31'
UNION ALL SELECT 2, * FROM moves WHERE note = 'driver''s copy'
UNION ALL SELECT 3, * FROM moves WHERE move_date <= '2023-03-31'
UNION ALL SELECT 4, * FROM moves WHERE note = 'x'' OR ''1''=''1'
"""

READ_LATIN1_TEXT = f"""
SELECT move_id,
       if(codes IS NULL, NULL, coalesce(array_to_string([chr(c) FOR c IN codes], ''), '')) AS label,
       len([c FOR c IN codes IF c >= 128])::INT AS non_ascii
FROM (SELECT move_id,
             [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(label_bytes), '..')] AS codes
      FROM ({MOVES}))
"""

GUARDED_READ = f"""
SELECT schema_name, object_name, move_id, move_date, amount
FROM stock_moves JOIN db_objects USING (object_id) JOIN db_schemas USING (schema_id)
WHERE {ANALYST_IS_ADMITTED} AND schema_id IN (
  SELECT schema_id FROM ({QUALIFYING_GRANTS}) WHERE principal_name = 'APP_ADMIN_NFT')
"""

CLOUD_READ_QUERY = """
SELECT move_id, sku, quantity, sum(size) OVER article / count(*) OVER article AS mean_size
FROM (SELECT *, abs(quantity::BIGINT) AS size FROM stock_moves)
WHERE sku IS NOT NULL AND quantity IS NOT NULL
WINDOW article AS (PARTITION BY sku)
QUALIFY size::HUGEINT * count(*) OVER article > 3 * sum(size) OVER article
"""

QUERY_ROLLUP_TOTALS = """
SELECT ['both', 'site', 'kind', 'all'][grouping(site_no, move_kind) + 1] AS grain,
       site_no, move_kind, count(*) AS move_count, count(DISTINCT sku) AS sku_count,
       sum(amount) AS amount_total
FROM stock_moves
GROUP BY CUBE (site_no, move_kind)
HAVING count(*) > 0
"""

QUERY_RUNNING_BALANCE = f"""
SELECT move_id, object_id, row_number() OVER ledger AS move_no,
       lag(move_id) OVER ledger AS previous_move_id,
       sum(coalesce(amount, 0)) OVER ledger AS balance,
       sum(coalesce(amount, 0)) OVER (ledger ROWS 2 PRECEDING) AS last_three
FROM ({MOVES})
WINDOW ledger AS (PARTITION BY object_id ORDER BY booked_at, move_id)
"""

QUERY_TOP_SKUS = f"""
SELECT site_no, (row_number() OVER (PARTITION BY site_no ORDER BY units DESC, sku))::INT AS rank_no,
       sku, units
FROM (SELECT site_no, sku, sum(abs(quantity::BIGINT))::BIGINT AS units FROM ({MOVES})
      WHERE move_kind = 'ISSUE' AND site_no IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
      GROUP BY site_no, sku)
QUALIFY rank_no <= 5
"""

QUERY_SET_COMPARISON = """
WITH pairs AS (SELECT * FROM stock_moves WHERE site_no IS NOT NULL AND sku IS NOT NULL),
     earlier AS (SELECT site_no, sku FROM pairs WHERE year(move_date) = 2023),
     later AS (SELECT site_no, sku FROM pairs WHERE year(move_date) = 2024)
SELECT *, 'kept' AS presence FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
"""
