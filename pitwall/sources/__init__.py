"""Sources and sinks: input tables, landed API pages, raw-table landing."""
