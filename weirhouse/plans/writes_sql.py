"""DuckDB SQL for the expected contents of the published tables."""

from weirhouse.plans.access_sql import ANALYST_IS_ADMITTED

PUBLISH_TYPED_MOVES = f"""
SELECT move_id, sku, try_cast(quantity AS SMALLINT) AS quantity,
       try_cast(round(amount, 2) AS DECIMAL(9, 2)) AS amount, note
FROM stock_moves m
WHERE {ANALYST_IS_ADMITTED}
  AND (strlen(sku) > 16 OR strlen(note) > 200 OR m.quantity NOT BETWEEN -32768 AND 32767
       OR abs(round(m.amount::DECIMAL(38, 4), 2)) >= 10000000) IS NOT TRUE
"""

PUBLISH_DAILY_TOTALS = """
SELECT site_no, move_date, count(*) AS move_count, sum(quantity)::BIGINT AS quantity_total,
       sum(amount) AS amount_total
FROM (SELECT DISTINCT * FROM stock_moves WHERE site_no IS NOT NULL AND move_date IS NOT NULL)
GROUP BY site_no, move_date
"""

PUBLISH_STOCK_ON_HAND = """
SELECT site_no, sku, sum(coalesce(quantity, 0))::BIGINT AS on_hand,
       last(move_id ORDER BY booked_at, move_id) AS last_move_id, max(booked_at) AS last_booked_at
FROM (SELECT DISTINCT * FROM stock_moves WHERE site_no IS NOT NULL AND sku IS NOT NULL)
GROUP BY site_no, sku
"""
