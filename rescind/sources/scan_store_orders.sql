-- scan_store_orders: DuckDB statement of the query's result, as of today.
SELECT store_order_id, external_order_id, str_id, order_date, do_created, do_packing, order_status, last_modified_ts
FROM store_orders
