-- nightly_report_refresh: DuckDB statement of the query's result, as of today.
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
),
split_amounts AS (
  SELECT cancelled_date,
    CAST(SUM(CASE WHEN return_reason IN ('HD Store Rejection (Exception)', 'C&C Store Rejection (Exception)', 'Click & Collect Store Rejection - Customer chose free delivery', 'Ready to Collect Order Not Collected') THEN cost END) AS DECIMAL(38,2)) AS store_cancellation_amount,
    CAST(SUM(CASE WHEN return_reason = 'Upfront Rejection (HD)' THEN cost END) AS DECIMAL(38,2)) AS upfront_cancellation_amount
  FROM daily_reason GROUP BY cancelled_date
),
combined AS (
  SELECT s.year, s.period, s.week, s.cancelled_date, 'FY' || right(CAST(s.year AS VARCHAR), 2) || 'P' || CAST(s.period AS VARCHAR) || 'W' || CAST(s.week AS VARCHAR) AS fy_period_week,
    k.store_cancellation_amount, s.store_cancellation_ordershare,
    k.upfront_cancellation_amount, u.upfront_cancellation_ordershare,
    CAST(k.store_cancellation_amount + k.upfront_cancellation_amount AS DECIMAL(38,2)) AS total_store_upfront_cancellation_amount,
    s.store_cancellation_ordershare + u.upfront_cancellation_ordershare AS total_store_upfront_cancellation_ordershare
  FROM store_share s
  JOIN upfront_share u ON u.cancelled_date = s.cancelled_date
  JOIN split_amounts k ON k.cancelled_date = s.cancelled_date
),
dim AS (
  SELECT d.cancelled_date, c.accounting_year AS year, c.accounting_week_number AS week, c.accounting_month_number AS period,
    'P' || CAST(c.accounting_month_number AS VARCHAR) || ' - W' || CAST(c.accounting_week_number AS VARCHAR) AS period_week,
    'FY' || right(CAST(c.accounting_year AS VARCHAR), 2) || 'P' || CAST(c.accounting_month_number AS VARCHAR) || 'W' || CAST(c.accounting_week_number AS VARCHAR) AS fy_period_week,
    'P' || CAST(c.accounting_month_number AS VARCHAR) AS period_number
  FROM (SELECT DISTINCT cancelled_date FROM daily_reason) d
  LEFT JOIN fiscal_calendar c ON c.date = d.cancelled_date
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
),
summary AS (
  SELECT w.*,
    LAG(cancelled_orders, 52, 0) OVER chrono AS cancelled_orders_ly,
    LAG(total_orders, 52, 0) OVER chrono AS total_orders_ly,
    LAG(cancellation_amount, 52, 0) OVER chrono AS cancellation_amount_ly,
    'P' || CAST(period AS VARCHAR) || ' - W' || CAST(week AS VARCHAR) AS period_week,
    'P' || CAST(period AS VARCHAR) AS period_number
  FROM weekly w
  WINDOW chrono AS (ORDER BY year ASC NULLS LAST, period ASC NULLS LAST, week ASC NULLS LAST)
)
SELECT 'cancelled_orders_main' AS report, current_date AS as_of, COUNT(*) AS row_count FROM trend
UNION ALL SELECT 'cancelled_orders_store_cancellation_ordershare' AS report, current_date AS as_of, COUNT(*) AS row_count FROM store_share
UNION ALL SELECT 'cancelled_orders_upfront_cancellation_ordershare' AS report, current_date AS as_of, COUNT(*) AS row_count FROM upfront_share
UNION ALL SELECT 'cancelled_orders_amount_ordershare' AS report, current_date AS as_of, COUNT(*) AS row_count FROM combined
UNION ALL SELECT 'cancelled_orders_dim_table' AS report, current_date AS as_of, COUNT(*) AS row_count FROM dim
UNION ALL SELECT 'cancelled_orders_total_week_level' AS report, current_date AS as_of, COUNT(*) AS row_count FROM weekly
UNION ALL SELECT 'cancelled_orders_summary' AS report, current_date AS as_of, COUNT(*) AS row_count FROM summary
