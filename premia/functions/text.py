"""Text cleaning of uploaded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break, ideographic, ...).
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"

# Policy-number texts that spreadsheet tools write for an empty cell, compared lower-cased.
BLANK_WORDS = ("", "nan", "none")


def clean_text(col: Column | str) -> Column:
    """Strip Unicode white space from both ends; inner text and case are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def nullif_blank(col: Column | str) -> Column:
    """Cleaned text, with empty text turned into NULL."""
    c = clean_text(col)
    return F.when(c != F.lit(""), c)


def is_blank_policy(cleaned: Column | str) -> Column:
    """True for a NULL, empty, ``nan`` or ``none`` policy number (any case)."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return c.isNull() | F.lower(c).isin(*BLANK_WORDS)


def file_extension(name: Column | str) -> Column:
    """Lower-cased text after the last dot of a file name; NULL when there is no dot."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.contains("."), F.lower(F.substring_index(c, ".", -1)))


def base_name(path: Column | str) -> Column:
    """File name without its folder, URL-decoded."""
    c = F.col(path) if isinstance(path, str) else path
    return F.url_decode(F.substring_index(c, "/", -1))
