"""Row filters with exact, case- and space-sensitive comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions whose requests are static assets, not pages.
STATIC_ASSET_EXTENSIONS = ("css", "js", "png", "ico")


def is_exactly(col: str, value: str) -> Column:
    """True only for an exact match; NULL and other spellings are false.

    A null-safe equality is never NULL itself, and unlike a ``coalesce`` it
    is pushed into the Parquet scan as a filter.
    """
    return F.col(col).eqNullSafe(F.lit(value))


def is_not_exactly(col: str, value: str) -> Column:
    """Keeps everything but an exact match, NULL included."""
    return ~is_exactly(col, value)


def not_static_asset(
    url_col: str = "url", extensions: Sequence[str] = STATIC_ASSET_EXTENSIONS
) -> Column:
    """False for URLs that end in ``.ext`` at the very end (case-sensitive).

    ``/a.js?v=3``, ``/a.JS``, ``/a.json`` and ``/a.css.map`` are kept.
    """
    pattern = r"\.(" + "|".join(extensions) + r")\z"
    return ~F.coalesce(F.col(url_col).rlike(pattern), F.lit(False))


def has_tx_id(col: str = "tx_id") -> Column:
    """A payment carries a non-null, non-empty transaction id."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))
