"""Overridable defaults for jobs that target a specific time or symbol."""

from datetime import UTC, datetime

# The close of the trading session that the jobs report on, and the symbols on the watch list.
SESSION_END = datetime(2024, 3, 5, 0, 30, tzinfo=UTC)
LEAD_SYMBOL = "QVORNX"
WATCH_LIST = (LEAD_SYMBOL, "QYRRAX", "UNLISTED")

# Train/test split: models are trained on data before this time and evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 5, tzinfo=UTC)

# Default maximum messages per micro-batch, and default trigger interval.
BATCH_CAP = 1000
BATCH_INTERVAL_SEC = 2.0
