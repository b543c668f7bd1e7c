"""Data quality checks for records that the load and the audit drop, merge or double-count."""
