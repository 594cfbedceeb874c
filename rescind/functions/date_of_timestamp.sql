-- date_of_timestamp: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, CAST(do_cancelled AS DATE) AS cancelled_date FROM store_order_items
