-- order_line_quarantine: DuckDB statement of the query's result.
WITH rejected AS (
  SELECT store_order_item_id, 'value' AS reason FROM store_order_items
  WHERE unit_price IS NULL OR unit_price < 0 OR quantity IS NULL OR quantity < 0
  UNION ALL
  SELECT store_order_item_id, 'date' FROM store_order_items i
  WHERE do_cancelled IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fiscal_calendar c WHERE c.date = CAST(i.do_cancelled AS DATE))
  UNION ALL
  SELECT store_order_item_id, 'order' FROM store_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.store_order_id = i.store_order_id)
)
SELECT store_order_item_id, reason, COUNT(*) AS source_rows FROM rejected GROUP BY store_order_item_id, reason
