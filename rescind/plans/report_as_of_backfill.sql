-- report_as_of_backfill: DuckDB statement of the query's result, as of today.
WITH as_ofs AS (SELECT CAST(d AS DATE) AS as_of FROM range(current_date - 6, current_date + 1, INTERVAL 1 DAY) t(d)),
bf_items AS (SELECT a.as_of, s.* FROM store_order_items s JOIN as_ofs a ON s.do_cancelled < ((a.as_of - 1) + TIME '23:59:59')),
hd_rule AS (
  SELECT i.as_of, i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN date_diff('minute', i.order_date, i.do_created) < 45 AND (i.parent_shipment_id = '0' OR i.parent_shipment_id IS NULL) THEN 'Upfront Rejection (HD)' ELSE 'HD Store Rejection (Exception)' END AS return_reason
  FROM bf_items i JOIN as_ofs a ON a.as_of = i.as_of
  WHERE i.str_id = '9999' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((a.as_of - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((a.as_of - 1) + TIME '23:59:59')
),
cc_rule AS (
  SELECT i.as_of, i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN trim(i.modification_description, ' ') = 'Cancelled' THEN 'C&C Store Rejection (Exception)' ELSE 'Click & Collect Store Rejection - Customer chose free delivery' END AS return_reason
  FROM bf_items i JOIN as_ofs a ON a.as_of = i.as_of
  WHERE i.str_id = '9996' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((a.as_of - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((a.as_of - 1) + TIME '23:59:59')
),
nc_rule AS (
  SELECT i.as_of, i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, 'Ready to Collect Order Not Collected' AS return_reason
  FROM bf_items i JOIN as_ofs a ON a.as_of = i.as_of
  WHERE i.do_cancelled > TIMESTAMP '2020-06-29 00:00:00' AND i.do_cancelled < ((a.as_of - 1) + TIME '23:59:59')
    AND trim(i.ship_status, ' ') = 'ItemCancelled' AND i.quantity_ready_to_collect > 0
),
lines AS (SELECT * FROM hd_rule UNION ALL SELECT * FROM cc_rule UNION ALL SELECT * FROM nc_rule),
packed AS (
  SELECT a.as_of, CAST(o.do_packing AS DATE) AS packing_date, COUNT(DISTINCT o.external_order_id) AS total_order_do_packing
  FROM store_orders o JOIN as_ofs a ON o.do_packing > TIMESTAMP '2020-06-29 00:00:00' AND o.do_packing < ((a.as_of - 1) + TIME '23:59:59')
  GROUP BY 1, 2
),
day_totals AS (
  SELECT as_of, cancelled_date, COUNT(DISTINCT external_order_id) AS cancelled_orders,
         CAST(SUM(cost) AS DECIMAL(38,2)) AS cancellation_amount
  FROM lines GROUP BY as_of, cancelled_date
),
weekly_raw AS (
  SELECT d.as_of, c.accounting_year AS year, c.accounting_month_number AS period, c.accounting_week_number AS week,
    c.calendar_week_end_date AS week_end_date,
    CAST(SUM(d.cancelled_orders) AS BIGINT) AS cancelled_orders,
    CAST(SUM(p.total_order_do_packing) AS BIGINT) AS total_orders,
    CAST(SUM(d.cancellation_amount) AS DECIMAL(38,2)) AS cancellation_amount
  FROM day_totals d
  LEFT JOIN packed p ON p.as_of = d.as_of AND p.packing_date = d.cancelled_date
  LEFT JOIN fiscal_calendar c ON c.date = d.cancelled_date
  GROUP BY 1, 2, 3, 4, 5
)
SELECT year, period, week, strftime(week_end_date - 6, '%Y-%m-%d') || ' -- ' || strftime(week_end_date, '%Y-%m-%d') AS date_range, cancelled_orders, total_orders,
  cancellation_amount, 'FY' || right(CAST(year AS VARCHAR), 2) || 'P' || CAST(period AS VARCHAR) || 'W' || CAST(week AS VARCHAR) AS fy_period_week, as_of
FROM weekly_raw
