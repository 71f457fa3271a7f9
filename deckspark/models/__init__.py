"""Deterministic models trained on decks and match results."""

from datetime import UTC, datetime

# Default train/test cutoff: models train on earlier data and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 4, 1, tzinfo=UTC)
