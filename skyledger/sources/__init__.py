"""Data sources and sinks: the weather API, files, catalog tables and databases."""
