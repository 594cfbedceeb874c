-- str_period_label: DuckDB statement of the query's result, as of today.
SELECT date, 'P' || CAST(accounting_month_number AS VARCHAR) AS period_number
FROM fiscal_calendar
