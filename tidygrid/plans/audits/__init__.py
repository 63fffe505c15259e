"""Read-only audits that report data quality issues in the stored warehouse."""
