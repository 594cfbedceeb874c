-- scan_order_items: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price, last_modified_ts
FROM store_order_items
