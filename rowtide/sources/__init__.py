"""Reading change logs: message-log records, envelope lines, table snapshots."""
