"""String helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def drop_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def is_int64_text(c: Column) -> Column:
    """True when the text is a decimal integer (optional minus) that fits in 64 bits."""
    return c.rlike(r"^-?[0-9]+$") & \
        c.try_cast("bigint").isNotNull()
