"""Sources and sinks: input tables, raw XML/CSV/JSON files, table writes."""
