-- filter_ready_to_collect: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, quantity_ready_to_collect FROM store_order_items WHERE quantity_ready_to_collect > 0
