"""Sources and sinks: stored tables, CSV files, workbooks and landed HTML."""
