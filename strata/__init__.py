"""strata: Bronze -> Silver -> Gold ETL and reporting for task-tracker and ERP records on Spark.

The package turns raw, nested API records (time entries, bills, installments, people,
sales) into typed, deduplicated Silver tables and builds reports on top of them, using
only built-in Spark DataFrame expressions wherever they can state the semantics.

Layout:
    functions/  column expressions (casts, array access, text normalisation, time)
    operators/  generic DataFrame operators (dedup, unnesting, joins, numbering, graphs)
    sources/    reading and writing layers, Bronze schemas, JSON ingest, Gold publish
    plans/      the business tables and reports, one module per domain
    streaming/  Structured Streaming jobs that keep tables current
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
