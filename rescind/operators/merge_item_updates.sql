-- merge_item_updates: DuckDB statement of the query's result, as of today.
WITH candidates AS (
  SELECT store_order_item_id, last_modified_ts AS version_ts, 0 AS is_change, CAST(NULL AS BIGINT) AS update_id,
         CAST(NULL AS TIMESTAMP) AS ingest_ts, 'E' AS op, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
  FROM store_order_items
  UNION ALL
  SELECT store_order_item_id, event_ts, 1, update_id, ingest_ts, op, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
  FROM order_item_updates
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY store_order_item_id
    ORDER BY version_ts DESC, is_change DESC, update_id DESC NULLS LAST, ingest_ts ASC NULLS LAST) AS rn
  FROM candidates
),
merged AS (
  SELECT store_order_item_id, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price, version_ts AS last_modified_ts
  FROM ranked WHERE rn = 1 AND op <> 'D'
)
SELECT * FROM merged
