-- filter_cancelled: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, do_cancelled FROM store_order_items
WHERE do_cancelled IS NOT NULL AND do_cancelled < ((current_date - 1) + TIME '23:59:59')
