-- filter_store_channel: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, str_id FROM store_order_items WHERE str_id = '9999'
