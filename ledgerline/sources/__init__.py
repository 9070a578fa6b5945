"""Sources and sinks: snapshot tables, CSV text, catalog tables and workbooks."""
