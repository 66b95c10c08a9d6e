"""Business definitions shared by the shop analyses."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.operators.timeline import Timeline

SHOPPER_TIMELINE = Timeline(("shopper_id",), "event_ts", "event_id")
# Inactivity timeout: a longer gap between events ends the session.
SESSION_GAP = timedelta(minutes=30)
# Attribution window: a purchase is attributed to clicks up to this long before it.
CLICK_SPAN = timedelta(hours=1)


def is_event_kind(kind: str) -> Column:
    """Return whether `event_kind` exactly matches `kind`."""
    return F.col("event_kind") == kind


def not_cancelled() -> Column:
    """Return true for purchases that were not cancelled, including those with a null outcome."""
    return ~F.col("outcome").eqNullSafe("cancelled")


def was_returned() -> Column:
    """Return true for returned purchases, false for completed ones, and null otherwise."""
    outcome = F.col("outcome")
    return F.when(outcome.isin("returned", "completed"), outcome == "returned")


def is_rated() -> Column:
    """Return whether a review has a valid star rating (1 to 5)."""
    return F.col("stars").between(1, 5)


def channel_flags() -> dict[str, Column]:
    """One-hot encode the web, store and phone channels; app and all others are the baseline."""
    channels = ("web", "store", "phone")
    return {
        f"is_{name}": F.col("channel").eqNullSafe(name).cast("double")
        for name in channels
    }
