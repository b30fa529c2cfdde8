"""Comparison of ids and codes that were typed in different ways."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def spelling_key(text: Column | str) -> Column:
    """Equal for texts that differ only in the case of A-Z or in white space at their ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.btrim(text, F.lit(" \t\r\n\v\f")), string.ascii_uppercase, string.ascii_lowercase)
