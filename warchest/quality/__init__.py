"""Data quality checks on the raw tables and marts, and reconciliation of reported totals with itemised amounts."""
