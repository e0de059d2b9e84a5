"""Sources and sinks: raw table scans and the bronze/silver/gold lake layout."""
