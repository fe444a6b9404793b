"""Lenient string parsers that return null for malformed values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_NUMBER = rf"{_PADDING}[+-]?(?:{_DECIMAL}|(?i:nan|inf(?:inity)?)){_PADDING}"
NUMBER_PATTERN = rf"\A{_NUMBER}\z"
COORDINATES_PATTERN = rf"\A{_NUMBER},{_NUMBER}\z"
DATE_PATTERN = (
    r"(?s)\A *+(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ].*+)?)?)? *+\z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def lenient_double(text: Column) -> Column:
    """Parse a decimal number, `nan`, `inf` or `infinity`, allowing `_` between digits.

    The pattern is checked first because a cast also accepts Java literals such as `35F` or `0x1p3`.
    """
    return F.when(text.rlike(NUMBER_PATTERN), _cast_to_double(text))


def split_coordinates(text: Column) -> Column:
    """Parse `latitude,longitude` into a struct, returning null unless both parts are numeric."""
    return F.when(
        text.rlike(COORDINATES_PATTERN),
        F.struct(
            _cast_to_double(F.substring_index(text, ",", 1)).alias("latitude"),
            _cast_to_double(F.substring_index(text, ",", -1)).alias("longitude"),
        ),
    )


def lenient_date(text: Column) -> Column:
    """Parse `yyyy`, `yyyy-m` or `yyyy-m-d`, ignoring any time or time zone after the day."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def _cast_to_double(text: Column) -> Column:
    # Try a direct cast first, as few values need cleaning. Once cleaned, only a signed NaN fails.
    cleaned = F.replace(strip(text), F.lit("_"))
    return F.coalesce(
        text.try_cast("double"), cleaned.try_cast("double"), F.lit(float("nan"))
    )
