-- filter_reporting_window: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, do_created FROM store_order_items
WHERE do_created > TIMESTAMP '2020-06-29 00:00:00' AND do_created < ((current_date - 1) + TIME '23:59:59')
