"""Predicates and derived columns on position rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse import schemas


def is_moving(v: str | Column = "v") -> Column:
    """True for a positive, non-NaN speed. Null, zero, negative and NaN are not moving.

    Spark orders NaN above every number, so ``v > 0`` alone would keep NaN.
    """
    c = F.col(v) if isinstance(v, str) else v
    return (c > 0) & ~F.isnan(c)


def is_valid_number(v: str | Column = "v") -> Column:
    c = F.col(v) if isinstance(v, str) else v
    return c.isNotNull() & ~F.isnan(c)


def hour_of(t: str | Column = "t") -> Column:
    """Hour of the run for a time in seconds since the start."""
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / 3600).cast("int")


def is_marker(link: str | Column = "link") -> Column:
    c = F.col(link) if isinstance(link, str) else link
    return c.isin(*schemas.MARKERS)


def on_link(link: str | Column = "link") -> Column:
    """The row places the vehicle on a road link (not null, not a marker)."""
    c = F.col(link) if isinstance(link, str) else link
    return c.isNotNull() & ~c.isin(*schemas.MARKERS)
