"""Sources and sinks: landed tables, CSV exports, warehouse tables, JDBC."""
