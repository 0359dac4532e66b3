"""Normalize manually entered text for matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that a Unicode homoglyph such as the Kelvin sign never becomes an ASCII letter."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(F.trim(text))
