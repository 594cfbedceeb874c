-- repacking_share_restatement: DuckDB statement of the query's result, as of today.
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
store_day AS (
  SELECT cancelled_date, COUNT(DISTINCT external_order_id) AS store_cancelled_orders
  FROM lines WHERE return_reason <> 'Upfront Rejection (HD)' GROUP BY cancelled_date
),
events AS (
  SELECT DISTINCT packing_event_id, store_order_id, external_order_id, event, event_ts FROM store_order_packings
  WHERE event IN ('Packed', 'Unpacked') AND event_ts > TIMESTAMP '2020-06-29 00:00:00' AND event_ts < ((current_date - 1) + TIME '23:59:59')
),
-- From each event until the next one, a store order stands as packed on the event's date, or on none.
states AS (
  SELECT *, CAST(event_ts AS DATE) AS day,
         CAST(lead(event_ts) OVER (PARTITION BY store_order_id ORDER BY event_ts, packing_event_id) AS DATE) AS next_day
  FROM events
),
packed AS (
  SELECT day, COUNT(DISTINCT external_order_id) AS orders_then,
         COUNT(DISTINCT external_order_id) FILTER (next_day IS NULL) AS orders_now
  FROM states WHERE event = 'Packed' AND (next_day IS NULL OR next_day > day) GROUP BY day
)
SELECT s.cancelled_date, s.store_cancelled_orders, COALESCE(p.orders_then, 0) AS packed_orders_then,
       COALESCE(p.orders_now, 0) AS packed_orders_now, s.store_cancelled_orders / NULLIF(p.orders_then, 0) AS ordershare_then,
       s.store_cancelled_orders / NULLIF(p.orders_now, 0) AS ordershare_now
FROM store_day s LEFT JOIN packed p ON p.day = s.cancelled_date
