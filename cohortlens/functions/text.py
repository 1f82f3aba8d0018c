"""Text expressions: Unicode-aware stripping and literal keyword matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text: Unicode white space (tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space) plus the ASCII separators
# U+001C to U+001F, which Python's str.strip also removes.
WHITE_SPACE_CODE_POINTS = (list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
                           + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break and ideographic spaces too).

    ``btrim`` with a character set runs as generated code, several times faster than a regex.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after stripping; NULL for NULL."""
    return strip_text(c) == F.lit("")


def contains_any(c: Column | str, terms: Iterable[str]) -> Column:
    """Case-sensitive literal substring test against any term; NULL text contains nothing."""
    c = col_of(c)
    terms = list(terms)
    if not terms:
        return F.lit(False)
    test = None
    for term in terms:
        hit = c.contains(F.lit(term))
        test = hit if test is None else (test | hit)
    return F.coalesce(test, F.lit(False))


def contains_any_ci(c: Column | str, terms: Iterable[str]) -> Column:
    """Case-insensitive literal substring test."""
    return contains_any(F.lower(col_of(c)), [t.lower() for t in terms])


def as_text(c: Column | str) -> Column:
    """Render any value as text, for long-form reports that stack columns of mixed types."""
    return col_of(c).cast("string")
