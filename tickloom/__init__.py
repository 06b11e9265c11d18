"""Market tick ingestion, candles, surveillance and research on Apache Spark."""

from tickloom.session import build_session, configure

__all__ = ["build_session", "configure"]
