-- date_week_range_label: DuckDB statement of the query's result, as of today.
SELECT week_end_date, strftime(week_end_date - 6, '%Y-%m-%d') || ' -- ' || strftime(week_end_date, '%Y-%m-%d') AS date_range
FROM (SELECT DISTINCT calendar_week_end_date AS week_end_date FROM fiscal_calendar) w
