-- filter_no_parent_shipment: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, parent_shipment_id FROM store_order_items
WHERE parent_shipment_id IS NULL OR parent_shipment_id = '0'
