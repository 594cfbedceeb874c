-- date_diff_minutes: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, date_diff('minute', order_date, do_created) AS order_to_created_minutes
FROM store_order_items
