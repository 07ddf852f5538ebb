"""Structured Streaming jobs that keep the line table and the dashboard figures current."""
