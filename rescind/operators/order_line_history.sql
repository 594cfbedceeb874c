-- order_line_history: DuckDB statement of the query's result.
WITH changes AS (
  SELECT * FROM order_item_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY ingest_ts) = 1
),
versions AS (
  SELECT store_order_item_id, last_modified_ts AS valid_from, CAST(NULL AS BIGINT) AS update_id, 'E' AS op,
         store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
  FROM store_order_items
  UNION ALL
  SELECT store_order_item_id, event_ts, update_id, op,
         store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
  FROM changes
),
kept AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY store_order_item_id, valid_from ORDER BY update_id DESC NULLS LAST) = 1
),
periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY store_order_item_id ORDER BY valid_from) AS valid_to FROM kept
)
SELECT store_order_item_id, valid_from, valid_to,
       store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
FROM periods WHERE op <> 'D'
