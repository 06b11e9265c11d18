"""Column expressions for times, prices, the wire format and statistics."""
