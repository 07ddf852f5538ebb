"""DataFrame-to-DataFrame report operators over order lines."""
