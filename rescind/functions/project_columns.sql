-- project_columns: DuckDB statement of the query's result, as of today.
SELECT i.external_order_id, CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS cost, CAST(i.do_cancelled AS DATE) AS cancelled_date FROM store_order_items i
