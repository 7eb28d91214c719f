"""Sources and sinks: landed topic tables, raw JSON-lines logs and topic messages."""
