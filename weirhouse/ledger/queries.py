"""Ledger queries that callers pass to a connection. All are Spark SQL unless noted."""

from weirhouse.operators.ordered import SEARCH_STRIDES

ALL_MOVES = "SELECT * FROM stock_moves"

MOVES_WITHOUT_TRANSFERS = """
SELECT move_id, move_kind, move_date, booked_at, amount, note
FROM stock_moves
WHERE move_kind IS DISTINCT FROM 'TRANSFER'
"""

# Parameters: the note to match, start date and end date (inclusive). A null disables that filter.
MOVES_BY_NOTE_AND_DAYS = """
SELECT move_id, move_date, note
FROM (SELECT *, string(?) AS wanted, date(?) AS first_day, date(?) AS last_day FROM stock_moves)
WHERE (wanted IS NULL OR note = wanted)
  AND (first_day IS NULL OR move_date >= first_day)
  AND (last_day IS NULL OR move_date <= last_day)
"""

# Pre-aggregate the ledger so that its largest table does not skew the join.
MONTHLY_SCHEMA_TOTALS = """
WITH by_site AS (
  SELECT object_id, trunc(date(booked_at), 'month') AS month_start, site_no,
         count(*) AS moves, sum(CAST(amount AS DECIMAL(28, 4))) AS amount
  FROM stock_moves
  GROUP BY ALL
)
SELECT schema_name, month_start, sum(moves) AS move_count,
       count(DISTINCT site_no) AS site_count, sum(amount) AS amount_total
FROM by_site
JOIN db_objects USING (object_id)
JOIN db_schemas USING (schema_id)
GROUP BY schema_name, month_start
"""

# Quantities are integers, so flooring the threshold (three times the mean) gives the same result.
# The extra hash join key forces dedicated shuffles, in which Spark can split a skewed SKU.
OUTLIER_MOVES = """
SELECT move_id, moves.sku, quantity, mean_size
FROM stock_moves AS moves
JOIN (
  SELECT sku, sum(abs(bigint(quantity))) / count(quantity) AS mean_size,
         3 * sum(abs(bigint(quantity))) DIV count(quantity) AS usual_limit
  FROM stock_moves
  WHERE quantity IS NOT NULL
  GROUP BY sku
) AS articles ON moves.sku = articles.sku AND hash(moves.sku) = hash(articles.sku)
WHERE abs(bigint(quantity)) > usual_limit
"""

# Pre-aggregate by SKU so the cube's four grouping sets expand those totals, not the full ledger.
TOTALS_AT_EVERY_LEVEL = """
WITH by_article AS (
  SELECT site_no, move_kind, sku, count(*) AS moves, sum(CAST(amount AS DECIMAL(28, 4))) AS amount
  FROM stock_moves
  GROUP BY site_no, move_kind, sku
)
SELECT elt(int(grouping_id()) + 1, 'both', 'site', 'kind', 'all') AS grain, site_no, move_kind,
       sum(moves) AS move_count, count(DISTINCT sku) AS sku_count, sum(amount) AS amount_total
FROM by_article
GROUP BY CUBE (site_no, move_kind)
"""

# Both parameters: the ledger's ``sample_split_points`` per table, ordered by BALANCE_ORDER.
# A binary search over them assigns each move to a range. Each range is windowed independently,
# then the row count, balance and last two moves of the preceding ranges are carried forward.
# That state is one row per range, so the broadcast does not grow with the ledger.
BALANCE_ORDER = ("booked_at", "move_id")
_RANGE_BOUNDARIES = "from_json(?, 'array<struct<object_id bigint, booked_at timestamp_ntz, move_id bigint>>')"
RUNNING_BALANCE = f"""
WITH moves AS (
  SELECT *, IF(is_cut, aggregate(array{tuple(SEARCH_STRIDES)}, 0, (passed, stride) -> IF(
              get({_RANGE_BOUNDARIES}, passed + stride - 1) <= struct(object_id, booked_at, move_id),
              passed + stride, passed)), 0) AS range_no
  FROM (SELECT DISTINCT move_id, object_id, booked_at, coalesce(amount, 0) AS amount,
               array_contains(array_distinct({_RANGE_BOUNDARIES}.object_id), object_id) AS is_cut
        FROM stock_moves)
), inside AS (
  SELECT *, row_number() OVER stretch AS position, lead(move_id) OVER stretch IS NULL AS is_last,
         sum(amount) OVER stretch AS subtotal, lag(move_id) OVER stretch AS previous_id,
         lag(amount) OVER stretch AS one_back, lag(amount, 2) OVER stretch AS two_back
  FROM moves
  WINDOW stretch AS (PARTITION BY is_cut, object_id, range_no ORDER BY booked_at, move_id)
), carried AS (
  SELECT object_id, range_no,
         (sum(position) OVER ledger) - position AS earlier_moves,
         (sum(subtotal) OVER ledger) - subtotal AS opening_balance,
         lag(move_id) OVER ledger AS closing_id, lag(amount) OVER ledger AS closing_amount,
         coalesce(lag(one_back) OVER ledger, lag(amount, 2) OVER ledger) AS amount_before_closing
  FROM inside
  WHERE is_last AND is_cut
  WINDOW ledger AS (PARTITION BY object_id ORDER BY range_no)
)
SELECT /*+ BROADCAST(carried) */
       move_id, object_id, coalesce(earlier_moves, 0) + position AS move_no,
       coalesce(previous_id, closing_id) AS previous_move_id,
       CAST(coalesce(opening_balance, 0) + subtotal AS DECIMAL(38, 4)) AS balance,
       CAST(amount + coalesce(one_back, closing_amount, 0)
                   + coalesce(two_back, IF(position = 1, amount_before_closing, closing_amount), 0)
            AS DECIMAL(38, 4)) AS last_three
FROM inside
LEFT JOIN carried USING (object_id, range_no)
"""

# Spark keeps only the top five rows per site in each task before the shuffle for the ranking.
MOST_ISSUED_ARTICLES = """
WITH issues AS (
  SELECT DISTINCT move_id, site_no, sku, quantity
  FROM stock_moves
  WHERE move_kind = 'ISSUE' AND site_no IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
), articles AS (
  SELECT site_no, sku, sum(abs(bigint(quantity))) AS units FROM issues GROUP BY site_no, sku
), ranked AS (
  SELECT site_no, row_number() OVER (PARTITION BY site_no ORDER BY units DESC, sku) AS rank_no,
         sku, units
  FROM articles
)
SELECT * FROM ranked WHERE rank_no <= 5
"""

# Parameters: the first day of the earlier year, of the later year, and of the year after.
# A single aggregation yields the intersection and both differences of the two years' SKU sets.
ASSORTMENT_CHANGES = """
WITH dated AS (
  SELECT site_no, sku, move_date, date(?) AS earlier, date(?) AS later, date(?) AS beyond
  FROM stock_moves
)
SELECT site_no, sku,
       CASE WHEN every(move_date < later) THEN 'dropped'
            WHEN every(move_date >= later) THEN 'added' ELSE 'kept' END AS presence
FROM dated
WHERE site_no IS NOT NULL AND sku IS NOT NULL AND move_date >= earlier AND move_date < beyond
GROUP BY site_no, sku
"""

# Apache Derby dialect, for a JDBC warehouse. The quoted identifiers and JDBC function escape are
# not Spark SQL: the query is pushed down to the database, which returns only the totals.
REMOTE_SITE_TOTALS = """
SELECT "site_no", "move_year", CAST(COUNT(*) AS BIGINT) AS "move_count",
       SUM({fn ABS(BIGINT("quantity"))}) AS "units_moved",
       SUM(CAST("amount" AS DECIMAL(31, 4))) AS "amount_total"
FROM (SELECT "site_no", YEAR("move_date") AS "move_year", "quantity", "amount" FROM stock_moves) m
GROUP BY "site_no", "move_year"
"""
