"""Domain definitions and business rules for the input tables, shared across analyses."""
