-- late_change_restatement: DuckDB statement of the query's result, as of today.
WITH candidates AS (
  SELECT store_order_item_id, last_modified_ts AS version_ts, 0 AS is_change, CAST(NULL AS BIGINT) AS update_id,
         CAST(NULL AS TIMESTAMP) AS ingest_ts, 'E' AS op, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
  FROM store_order_items
  UNION ALL
  SELECT store_order_item_id, event_ts, 1, update_id, ingest_ts, op, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price
  FROM order_item_updates
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY store_order_item_id
    ORDER BY version_ts DESC, is_change DESC, update_id DESC NULLS LAST, ingest_ts ASC NULLS LAST) AS rn
  FROM candidates
),
merged AS (
  SELECT store_order_item_id, store_order_id, external_order_id, line_number, str_id, sku, order_date, do_created, do_cancelled, parent_shipment_id, modification_description, ship_status, quantity, quantity_ready_to_collect, unit_price, version_ts AS last_modified_ts
  FROM ranked WHERE rn = 1 AND op <> 'D'
),
hd_before AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN date_diff('minute', i.order_date, i.do_created) < 45 AND (i.parent_shipment_id = '0' OR i.parent_shipment_id IS NULL) THEN 'Upfront Rejection (HD)' ELSE 'HD Store Rejection (Exception)' END AS return_reason
  FROM store_order_items i
  WHERE i.str_id = '9999' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
cc_before AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN trim(i.modification_description, ' ') = 'Cancelled' THEN 'C&C Store Rejection (Exception)' ELSE 'Click & Collect Store Rejection - Customer chose free delivery' END AS return_reason
  FROM store_order_items i
  WHERE i.str_id = '9996' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
nc_before AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, 'Ready to Collect Order Not Collected' AS return_reason
  FROM store_order_items i
  WHERE i.do_cancelled > TIMESTAMP '2020-06-29 00:00:00' AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
    AND trim(i.ship_status, ' ') = 'ItemCancelled' AND i.quantity_ready_to_collect > 0
),
lines_before AS (
  SELECT * FROM hd_before UNION ALL SELECT * FROM cc_before UNION ALL SELECT * FROM nc_before
),
hd_rule AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN date_diff('minute', i.order_date, i.do_created) < 45 AND (i.parent_shipment_id = '0' OR i.parent_shipment_id IS NULL) THEN 'Upfront Rejection (HD)' ELSE 'HD Store Rejection (Exception)' END AS return_reason
  FROM merged i
  WHERE i.str_id = '9999' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
cc_rule AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN trim(i.modification_description, ' ') = 'Cancelled' THEN 'C&C Store Rejection (Exception)' ELSE 'Click & Collect Store Rejection - Customer chose free delivery' END AS return_reason
  FROM merged i
  WHERE i.str_id = '9996' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
nc_rule AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, 'Ready to Collect Order Not Collected' AS return_reason
  FROM merged i
  WHERE i.do_cancelled > TIMESTAMP '2020-06-29 00:00:00' AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
    AND trim(i.ship_status, ' ') = 'ItemCancelled' AND i.quantity_ready_to_collect > 0
),
lines AS (
  SELECT * FROM hd_rule UNION ALL SELECT * FROM cc_rule UNION ALL SELECT * FROM nc_rule
),
cost_before AS (SELECT cancelled_date, return_reason, CAST(SUM(cost) AS DECIMAL(38,2)) AS cost
  FROM lines_before GROUP BY 1, 2),
cost_after AS (SELECT cancelled_date, return_reason, CAST(SUM(cost) AS DECIMAL(38,2)) AS cost
  FROM lines GROUP BY 1, 2)
SELECT COALESCE(b.cancelled_date, a.cancelled_date) AS cancelled_date,
  COALESCE(b.return_reason, a.return_reason) AS return_reason,
  b.cost AS cost_before, a.cost AS cost_after,
  CAST(COALESCE(a.cost, 0) - COALESCE(b.cost, 0) AS DECIMAL(38,2)) AS cost_change
FROM cost_before b FULL OUTER JOIN cost_after a
  ON a.cancelled_date = b.cancelled_date AND a.return_reason = b.return_reason
WHERE b.cost IS DISTINCT FROM a.cost
