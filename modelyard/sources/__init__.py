"""Data sources and sinks: explicit schemas, file formats and tables with idempotent writes."""
