-- agg_conditional_sum: DuckDB statement of the query's result, as of today.
WITH hd_rule AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN date_diff('minute', i.order_date, i.do_created) < 45 AND (i.parent_shipment_id = '0' OR i.parent_shipment_id IS NULL) THEN 'Upfront Rejection (HD)' ELSE 'HD Store Rejection (Exception)' END AS return_reason
  FROM store_order_items i
  WHERE i.str_id = '9999' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
cc_rule AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN trim(i.modification_description, ' ') = 'Cancelled' THEN 'C&C Store Rejection (Exception)' ELSE 'Click & Collect Store Rejection - Customer chose free delivery' END AS return_reason
  FROM store_order_items i
  WHERE i.str_id = '9996' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
nc_rule AS (
  SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, 'Ready to Collect Order Not Collected' AS return_reason
  FROM store_order_items i
  WHERE i.do_cancelled > TIMESTAMP '2020-06-29 00:00:00' AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
    AND trim(i.ship_status, ' ') = 'ItemCancelled' AND i.quantity_ready_to_collect > 0
),
lines AS (
  SELECT * FROM hd_rule UNION ALL SELECT * FROM cc_rule UNION ALL SELECT * FROM nc_rule
),
daily_reason AS (
  SELECT cancelled_date, return_reason, CAST(SUM(cost) AS DECIMAL(38,2)) AS cost
  FROM lines GROUP BY cancelled_date, return_reason
),
split_amounts AS (
  SELECT cancelled_date,
    CAST(SUM(CASE WHEN return_reason IN ('HD Store Rejection (Exception)', 'C&C Store Rejection (Exception)', 'Click & Collect Store Rejection - Customer chose free delivery', 'Ready to Collect Order Not Collected') THEN cost END) AS DECIMAL(38,2)) AS store_cancellation_amount,
    CAST(SUM(CASE WHEN return_reason = 'Upfront Rejection (HD)' THEN cost END) AS DECIMAL(38,2)) AS upfront_cancellation_amount
  FROM daily_reason GROUP BY cancelled_date
)
SELECT * FROM split_amounts
