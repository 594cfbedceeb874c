-- scan_fiscal_calendar: DuckDB statement of the query's result, as of today.
SELECT date, accounting_year, accounting_month_number, accounting_week_number, calendar_week_end_date
FROM fiscal_calendar
