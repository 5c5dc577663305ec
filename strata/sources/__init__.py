"""Sources and sinks: layer reads and writes, Bronze schemas, JSON ingest and Gold publish."""
