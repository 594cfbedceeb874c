-- math_line_cost: DuckDB statement of the query's result, as of today.
SELECT store_order_item_id, CAST(unit_price * quantity AS DECIMAL(38,2)) AS cost FROM store_order_items
