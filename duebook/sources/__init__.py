"""Data sources and sinks: inbox files, table exports and the warehouse."""
