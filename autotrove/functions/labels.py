"""Text clean-up, relabelling and banding expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from autotrove.functions.casts import strip_spaces


def blank_to_null(c: Column) -> Column:
    """Trim spaces and turn the empty string into NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def is_missing(c: Column) -> Column:
    """True when the value is NULL, empty or only spaces."""
    return blank_to_null(c).isNull()


def relabel(c: Column, codes: Sequence[tuple[str, str]], unknown: str) -> Column:
    """Map known codes (compared in lower case) to labels.

    NULL becomes ``unknown``; any other value passes through unchanged.
    """
    low = F.lower(c)
    expr = F
    for code, label in codes:
        expr = expr.when(low == F.lit(code), F.lit(label))
    return expr.when(c.isNull(), F.lit(unknown)).otherwise(c)


def band(c: Column, edges: Sequence[tuple[int, object]], top: object) -> Column:
    """First edge with ``c < edge`` wins; otherwise (also for NULL) ``top``."""
    expr = F
    for edge, value in edges:
        expr = expr.when(c < F.lit(edge), F.lit(value))
    return expr.otherwise(F.lit(top))


def null_as_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def joined_key(*parts: Column, sep: str = " | ") -> Column:
    """Concatenate parts with a separator, a NULL part counting as empty text."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(null_as_empty(p))
    return F.concat(*pieces)
