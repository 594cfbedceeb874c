-- join_daily_metrics_inner: DuckDB statement of the query's result, as of today.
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
total_order_do_packing_days AS (
  SELECT CAST(do_packing AS DATE) AS packing_date, COUNT(DISTINCT external_order_id) AS total_order_do_packing
  FROM store_orders
  WHERE do_packing > TIMESTAMP '2020-06-29 00:00:00' AND do_packing < ((current_date - 1) + TIME '23:59:59')
  GROUP BY CAST(do_packing AS DATE)
),
total_order_do_created_days AS (
  SELECT CAST(do_created AS DATE) AS created_date, COUNT(DISTINCT external_order_id) AS total_order_do_created
  FROM store_orders
  WHERE do_created > TIMESTAMP '2020-06-29 00:00:00' AND do_created < ((current_date - 1) + TIME '23:59:59')
  GROUP BY CAST(do_created AS DATE)
),
store_day AS (
  SELECT cancelled_date, COUNT(DISTINCT external_order_id) AS store_cancelled_orders,
         CAST(SUM(cost) AS DECIMAL(38,2)) AS store_cancellation_amount
  FROM lines WHERE return_reason <> 'Upfront Rejection (HD)' GROUP BY cancelled_date
),
store_share AS (
  SELECT c.accounting_year AS year, c.accounting_month_number AS period, c.accounting_week_number AS week,
    s.cancelled_date, s.store_cancellation_amount,
    CAST(s.store_cancelled_orders AS DOUBLE) / p.total_order_do_packing AS store_cancellation_ordershare
  FROM store_day s
  LEFT JOIN total_order_do_packing_days p ON p.packing_date = s.cancelled_date
  LEFT JOIN fiscal_calendar c ON c.date = s.cancelled_date
),
upfront_day AS (
  SELECT cancelled_date, COUNT(DISTINCT external_order_id) AS upfront_cancelled_orders,
         CAST(SUM(cost) AS DECIMAL(38,2)) AS upfront_cancellation_amount
  FROM lines WHERE return_reason = 'Upfront Rejection (HD)' GROUP BY cancelled_date
),
upfront_share AS (
  SELECT c.accounting_year AS year, c.accounting_month_number AS period, c.accounting_week_number AS week,
    u.cancelled_date, u.upfront_cancellation_amount,
    CAST(u.upfront_cancelled_orders AS DOUBLE) / p.total_order_do_created AS upfront_cancellation_ordershare
  FROM upfront_day u
  LEFT JOIN total_order_do_created_days p ON p.created_date = u.cancelled_date
  LEFT JOIN fiscal_calendar c ON c.date = u.cancelled_date
)
SELECT s.cancelled_date, s.store_cancellation_ordershare, u.upfront_cancellation_ordershare
FROM store_share s JOIN upfront_share u ON u.cancelled_date = s.cancelled_date
