-- daily_created_orders: DuckDB statement of the query's result, as of today.
WITH total_order_do_created_days AS (
  SELECT CAST(do_created AS DATE) AS created_date, COUNT(DISTINCT external_order_id) AS total_order_do_created
  FROM store_orders
  WHERE do_created > TIMESTAMP '2020-06-29 00:00:00' AND do_created < ((current_date - 1) + TIME '23:59:59')
  GROUP BY CAST(do_created AS DATE)
)
SELECT * FROM total_order_do_created_days
