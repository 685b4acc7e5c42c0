"""Data sources and sinks: input tables, CSV deliveries and the warehouse."""
