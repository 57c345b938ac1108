"""Data sources and sinks: input folders, output tables and message brokers."""
