"""The business tables and reports, one module per domain."""
