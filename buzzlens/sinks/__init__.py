"""Database sinks: keyed JDBC tables loaded all or nothing."""
