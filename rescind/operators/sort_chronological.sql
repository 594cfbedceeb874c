-- sort_chronological: DuckDB statement of the query's result, as of today.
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
day_totals AS (
  SELECT cancelled_date, COUNT(DISTINCT external_order_id) AS cancelled_orders,
         CAST(SUM(cost) AS DECIMAL(38,2)) AS cancellation_amount
  FROM lines GROUP BY cancelled_date
),
totals AS (
  SELECT d.cancelled_date, d.cancelled_orders, p.total_order_do_packing AS total_orders, d.cancellation_amount
  FROM day_totals d LEFT JOIN total_order_do_packing_days p ON p.packing_date = d.cancelled_date
),
weekly_raw AS (
  SELECT c.accounting_year AS year, c.accounting_month_number AS period, c.accounting_week_number AS week,
    c.calendar_week_end_date AS week_end_date,
    CAST(SUM(t.cancelled_orders) AS BIGINT) AS cancelled_orders,
    CAST(SUM(t.total_orders) AS BIGINT) AS total_orders,
    CAST(SUM(t.cancellation_amount) AS DECIMAL(38,2)) AS cancellation_amount
  FROM totals t LEFT JOIN fiscal_calendar c ON c.date = t.cancelled_date
  GROUP BY 1, 2, 3, 4
),
weekly AS (
  SELECT year, period, week, strftime(week_end_date - 6, '%Y-%m-%d') || ' -- ' || strftime(week_end_date, '%Y-%m-%d') AS date_range,
    cancelled_orders, total_orders, cancellation_amount, 'FY' || right(CAST(year AS VARCHAR), 2) || 'P' || CAST(period AS VARCHAR) || 'W' || CAST(week AS VARCHAR) AS fy_period_week
  FROM weekly_raw
)
SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS LAST, period ASC NULLS LAST, week ASC NULLS LAST) AS BIGINT) AS position, year, period, week, fy_period_week
FROM weekly
ORDER BY position
