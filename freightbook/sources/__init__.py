"""Sources and sinks for the feed's data: tables, folders and SQL databases."""
