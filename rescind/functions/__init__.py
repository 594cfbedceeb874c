"""Column expressions shared by the rules and reports."""
