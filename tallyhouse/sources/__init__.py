"""Data sources and sinks: raw sources, warehouse tables and replayed streams."""
