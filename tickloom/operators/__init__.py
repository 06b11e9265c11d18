"""DataFrame transformations for ticks, candles and messages."""
