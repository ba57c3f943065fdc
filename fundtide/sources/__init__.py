"""Sources and sinks: input tables, ZIP archives, CSV folders and stored tables."""
