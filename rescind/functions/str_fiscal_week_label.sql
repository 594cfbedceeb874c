-- str_fiscal_week_label: DuckDB statement of the query's result, as of today.
SELECT date, 'FY' || right(CAST(accounting_year AS VARCHAR), 2) || 'P' || CAST(accounting_month_number AS VARCHAR) || 'W' || CAST(accounting_week_number AS VARCHAR) AS fy_period_week
FROM fiscal_calendar
