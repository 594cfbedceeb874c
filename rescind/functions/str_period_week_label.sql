-- str_period_week_label: DuckDB statement of the query's result, as of today.
SELECT date, 'P' || CAST(accounting_month_number AS VARCHAR) || ' - W' || CAST(accounting_week_number AS VARCHAR) AS period_week
FROM fiscal_calendar
