"""Data sources and sinks: exports, the weather service, warehouse tables and JDBC."""
