"""Sources and sinks: raw files, the weather API, SQL databases and the warehouse."""
