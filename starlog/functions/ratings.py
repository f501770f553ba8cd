"""Rating validity, fact keys and the ``user::film::stars::epoch`` line format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlog.functions.text import trim_unicode

# The rating scale: half stars from 0.5 to 5.0.
VALID_STARS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def is_valid_stars(stars: Column) -> Column:
    """True for a star value on the half-star scale, false otherwise (never NULL)."""
    return F.coalesce(stars.isin(*VALID_STARS), F.lit(False))


def rating_id(user_id: Column, film_id: Column, rated_at: Column, stars: Column) -> Column:
    """Fact key ``user-film-epoch-stars`` with stars written to one decimal."""
    return F.concat_ws("-", user_id.cast("string"), film_id.cast("string"),
                       rated_at.cast("string"),
                       stars.cast("decimal(3,1)").cast("string"))


INT_TEXT = r"^-?[0-9]+\z"
STARS_TEXT = r"^[0-9]+(\.[0-9]+)?\z"


def parse_rating_line(line: Column) -> dict[str, Column]:
    """Typed fields and the first failed check of a ``user::film::stars::epoch`` line.

    The line loses one trailing carriage return and surrounding white space, then
    must split on the literal ``::`` into exactly four fields: 64-bit decimal ids,
    stars as digits with an optional fraction on the half-star scale, and a 64-bit
    epoch.  ``reason`` is NULL for a valid line.
    """
    text = trim_unicode(F.regexp_replace(line, r"\r\z", ""))
    parts = F.split(text, "::", -1)
    n_fields = F.size(parts)

    def field(i: int) -> Column:
        return F.get(parts, i)

    user_id = F.when(field(0).rlike(INT_TEXT), field(0).try_cast("bigint"))
    film_id = F.when(field(1).rlike(INT_TEXT), field(1).try_cast("bigint"))
    stars_num = F.when(field(2).rlike(STARS_TEXT), field(2).try_cast("double"))
    stars = F.when(is_valid_stars(stars_num), stars_num)
    rated_at = F.when(field(3).rlike(INT_TEXT), field(3).try_cast("bigint"))
    reason = (F.when(text == "", F.lit("empty line"))
              .when(n_fields != 4, F.lit("not four fields"))
              .when(user_id.isNull(), F.lit("bad user_id"))
              .when(film_id.isNull(), F.lit("bad film_id"))
              .when(stars.isNull(), F.lit("bad stars"))
              .when(rated_at.isNull(), F.lit("bad rated_at")))
    return {"user_id": user_id, "film_id": film_id, "stars": stars,
            "rated_at": rated_at, "reason": reason}
