-- cancellation_trend: DuckDB statement of the query's result, as of today.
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
baselines AS (
  SELECT d.*,
    CAST(SUM(cost) OVER w_long AS DOUBLE) / NULLIF(COUNT(cost) OVER w_long, 0) AS moving_cost,
    CAST(SUM(cost) OVER w_short AS DOUBLE) / NULLIF(COUNT(cost) OVER w_short, 0) AS moving_cost_4_weeks
  FROM daily_reason d
  WINDOW w_long AS (PARTITION BY return_reason ORDER BY cancelled_date ROWS BETWEEN 84 PRECEDING AND 1 PRECEDING),
         w_short AS (PARTITION BY return_reason ORDER BY cancelled_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
deviations AS (
  SELECT b.*,
    CASE WHEN b.moving_cost = 0 THEN NULL ELSE CAST(b.cost AS DOUBLE) / b.moving_cost - 1 END AS var,
    CASE WHEN b.moving_cost_4_weeks = 0 THEN NULL ELSE CAST(b.cost AS DOUBLE) / b.moving_cost_4_weeks - 1 END AS var_4_weeks
  FROM baselines b
),
trend AS (
  SELECT c.accounting_year AS year, c.accounting_month_number AS period, c.accounting_week_number AS week,
    'FY' || right(CAST(c.accounting_year AS VARCHAR), 2) || 'P' || CAST(c.accounting_month_number AS VARCHAR) || 'W' || CAST(c.accounting_week_number AS VARCHAR) AS fy_period_week,
    d.cancelled_date, d.cost, d.moving_cost, d.var, d.moving_cost_4_weeks, d.var_4_weeks, d.return_reason
  FROM deviations d LEFT JOIN fiscal_calendar c ON c.date = d.cancelled_date
)
SELECT * FROM trend
