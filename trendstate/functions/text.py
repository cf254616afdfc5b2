"""Text helpers: name lists, secret masking and JSON-safe conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_list(csv: str | None, upper: bool = False) -> list[str]:
    """Split a comma list: trim each token, drop empty and repeated tokens, keep order."""
    out: list[str] = []
    for token in (csv or "").split(","):
        token = token.strip()
        if upper:
            token = token.upper()
        if token and token not in out:
            out.append(token)
    return out


def mask_api_keys(error: Column | str) -> Column:
    """Replace every value after ``key=`` (up to ``&``, white space or the end) with ``***``."""
    return F.regexp_replace(error, r"key=[^&\s]*", "key=***")


def clip(text: Column | str, n: int) -> Column:
    """At most ``n`` characters."""
    return F.substring(text, 1, n)
