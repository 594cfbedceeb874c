-- cancellation_deviation_drivers: DuckDB statement of the query's result, as of today.
WITH hd_rule AS (
  SELECT i.str_id, i.sku, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN date_diff('minute', i.order_date, i.do_created) < 45 AND (i.parent_shipment_id = '0' OR i.parent_shipment_id IS NULL) THEN 'Upfront Rejection (HD)' ELSE 'HD Store Rejection (Exception)' END AS return_reason
  FROM store_order_items i
  WHERE i.str_id = '9999' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
cc_rule AS (
  SELECT i.str_id, i.sku, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, CASE WHEN trim(i.modification_description, ' ') = 'Cancelled' THEN 'C&C Store Rejection (Exception)' ELSE 'Click & Collect Store Rejection - Customer chose free delivery' END AS return_reason
  FROM store_order_items i
  WHERE i.str_id = '9996' AND i.do_created > TIMESTAMP '2020-06-29 00:00:00' AND i.do_created < ((current_date - 1) + TIME '23:59:59')
    AND i.do_cancelled IS NOT NULL AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
),
nc_rule AS (
  SELECT i.str_id, i.sku, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date, 'Ready to Collect Order Not Collected' AS return_reason
  FROM store_order_items i
  WHERE i.do_cancelled > TIMESTAMP '2020-06-29 00:00:00' AND i.do_cancelled < ((current_date - 1) + TIME '23:59:59')
    AND trim(i.ship_status, ' ') = 'ItemCancelled' AND i.quantity_ready_to_collect > 0
),
lines AS (
  SELECT * FROM hd_rule UNION ALL SELECT * FROM cc_rule UNION ALL SELECT * FROM nc_rule
),
days AS (
  SELECT return_reason, cancelled_date, SUM(cost) AS cost,
         row_number() OVER (PARTITION BY return_reason ORDER BY cancelled_date) AS n
  FROM lines GROUP BY return_reason, cancelled_date
),
pairs AS (
  SELECT t.return_reason, t.cancelled_date, t.cost AS day_cost, b.cancelled_date AS source, b.cost AS source_cost, b.n = t.n AS own
  FROM days t JOIN days b ON b.return_reason = t.return_reason AND b.n BETWEEN t.n - 84 AND t.n AND b.cost IS NOT NULL
  WHERE t.cost IS NOT NULL
),
targets AS (
  SELECT return_reason, cancelled_date, any_value(day_cost) AS day_cost, COUNT(*) - 1 AS n,
         SUM(CASE WHEN own THEN 0 ELSE source_cost END) AS base
  FROM pairs GROUP BY return_reason, cancelled_date HAVING COUNT(*) > 1
),
sums AS (
  SELECT return_reason, cancelled_date, str_id, sku, SUM(COALESCE(cost, 0)) AS cost FROM lines GROUP BY ALL
),
cells AS (
  SELECT p.return_reason, p.cancelled_date, s.str_id, s.sku,
         SUM(CASE WHEN p.own THEN s.cost ELSE 0 END) AS cost, SUM(CASE WHEN p.own THEN 0 ELSE s.cost END) AS base
  FROM pairs p JOIN sums s ON s.return_reason = p.return_reason AND s.cancelled_date = p.source
  GROUP BY ALL
),
stores AS (
  SELECT c.return_reason, c.cancelled_date, c.str_id, SUM(c.cost) AS cost, SUM(c.base) AS base, t.n, t.day_cost, t.base AS day_base,
         row_number() OVER (PARTITION BY c.return_reason, c.cancelled_date
           ORDER BY abs(SUM(c.cost) * t.n - SUM(c.base)) DESC, c.str_id ASC NULLS LAST) AS store_rank
  FROM cells c JOIN targets t ON t.return_reason = c.return_reason AND t.cancelled_date = c.cancelled_date
  GROUP BY c.return_reason, c.cancelled_date, c.str_id, t.n, t.day_cost, t.base
  QUALIFY store_rank <= 3
),
items AS (
  SELECT s.* REPLACE (c.cost AS cost, c.base AS base), c.sku,
         row_number() OVER (PARTITION BY s.return_reason, s.cancelled_date, s.store_rank
           ORDER BY abs(c.cost * s.n - c.base) DESC, c.sku ASC NULLS LAST) AS item_rank
  FROM stores s JOIN cells c ON c.return_reason = s.return_reason AND c.cancelled_date = s.cancelled_date
    AND c.str_id IS NOT DISTINCT FROM s.str_id
  QUALIFY item_rank <= 3
),
found AS (SELECT * FROM items UNION ALL SELECT *, NULL, 0 FROM stores)
SELECT cancelled_date, return_reason, CAST(store_rank AS INT) AS store_rank, CAST(item_rank AS INT) AS item_rank, str_id, sku,
       CAST(cost AS DECIMAL(38,2)) AS cost, CAST(base AS DOUBLE) / n AS baseline,
       CAST(cost * n - base AS DOUBLE) / n AS contribution, CAST(day_cost AS DOUBLE) - CAST(day_base AS DOUBLE) / n AS deviation
FROM found
