"""Text helpers: byte decoding, declared widths and gauge labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def fits_width(text: Column, width: int | None) -> Column:
    """True when the text fits a ``VARCHAR(width)``: after dropping trailing spaces beyond
    the limit, at most ``width`` characters remain. NULL and unlimited columns fit."""
    if width is None:
        return F.lit(True)
    return text.isNull() | (F.length(F.rtrim(text)) <= F.lit(width))


def cut_to_width(text: Column, width: int | None) -> Column:
    """The stored form of a fitting text: trailing spaces beyond the limit are cut."""
    if width is None:
        return text
    return F.when(F.length(text) > F.lit(width), F.substring(text, 1, width)).otherwise(text)


def gauge_label(country: Column, default: str = "Unknown") -> Column:
    """Metrics label of a group value: NULL and '' share the default label; other text is
    kept exactly (spaces and case included)."""
    return F.coalesce(F.nullif(country, F.lit("")), F.lit(default))
