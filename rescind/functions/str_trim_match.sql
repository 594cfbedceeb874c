-- str_trim_match: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id,
  trim(modification_description, ' ') = 'Cancelled' AS description_is_cancelled,
  trim(ship_status, ' ') = 'ItemCancelled' AS status_is_item_cancelled
FROM store_order_items
