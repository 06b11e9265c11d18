"""Long-running Structured Streaming services that keep tables up to date."""
