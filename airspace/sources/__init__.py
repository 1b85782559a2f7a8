"""Sources and sinks: stored tables, broker topics, landed files and JDBC databases."""
