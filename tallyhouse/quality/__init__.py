"""Data quality checks, quality gates, stored reports and reconciliation."""
