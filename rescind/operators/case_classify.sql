-- case_classify: DuckDB statement of the query's result, as of today.
SELECT i.store_order_item_id,
  CASE WHEN date_diff('minute', i.order_date, i.do_created) < 45 AND (i.parent_shipment_id = '0' OR i.parent_shipment_id IS NULL) THEN 'Upfront Rejection (HD)' ELSE 'HD Store Rejection (Exception)' END AS delivery_reason,
  CASE WHEN trim(i.modification_description, ' ') = 'Cancelled' THEN 'C&C Store Rejection (Exception)' ELSE 'Click & Collect Store Rejection - Customer chose free delivery' END AS collect_reason
FROM store_order_items i
