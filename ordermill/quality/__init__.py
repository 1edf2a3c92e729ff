"""Data quality: row-level rules, table-level checks and cross-row audits."""
