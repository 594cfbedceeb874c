-- daily_packed_orders: DuckDB statement of the query's result, as of today.
WITH total_order_do_packing_days AS (
  SELECT CAST(do_packing AS DATE) AS packing_date, COUNT(DISTINCT external_order_id) AS total_order_do_packing
  FROM store_orders
  WHERE do_packing > TIMESTAMP '2020-06-29 00:00:00' AND do_packing < ((current_date - 1) + TIME '23:59:59')
  GROUP BY CAST(do_packing AS DATE)
)
SELECT * FROM total_order_do_packing_days
