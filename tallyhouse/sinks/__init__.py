"""Output sinks for tables and reports."""
