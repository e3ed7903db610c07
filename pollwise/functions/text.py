"""Text helpers: names, lenient integers, age bands, JSON member text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands used by the turnout and vote breakdowns, lower bounds inclusive.
AGE_BANDS = [(18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"), (45, 54, "45-54"), (55, 64, "55-64")]
OLDEST_BAND = (65, "65+")
UNKNOWN_BAND = "unknown"

_SIGNED_DIGITS = r"^\s*(-?[0-9]+)\s*$"
_DIGITS = r"^\s*([0-9]+)\s*$"

#: Reader options that accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def full_name(title: Column, first: Column, last: Column) -> Column:
    """Title, first and last name joined by single spaces, NULL parts skipped."""
    return F.concat_ws(" ", title, first, last)


def lenient_int(text: Column, allow_sign: bool = True) -> Column:
    """INT from text that, trimmed of white space, is digits (with an optional
    leading minus when ``allow_sign``) within INT range; otherwise NULL."""
    pattern = _SIGNED_DIGITS if allow_sign else _DIGITS
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern), digits.try_cast("int"))


def age_band(age: Column) -> Column:
    """Age band label of an INT age; NULL or under 18 is ``unknown``."""
    expr = F.when(age.isNull() | (age < AGE_BANDS[0][0]), F.lit(UNKNOWN_BAND))
    for low, high, label in AGE_BANDS:
        expr = expr.when(age <= high, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND[1]))


def is_braced(text: Column) -> Column:
    """Whether the text, white space aside, starts and ends as a JSON object does."""
    bare = F.btrim(text, F.lit(" \t\r\n"))
    return bare.startswith("{") & bare.endswith("}")


def in_array(text: Column) -> Column:
    """The text as the element of a JSON array: a reader then meets whatever follows the first value."""
    return F.concat(F.lit("["), text, F.lit("]"))


def json_member_text(raw: Column, message: Column, member: str) -> Column:
    """Keep a decoded member only when it was a JSON string or number.

    ``raw`` is the member as ``from_json`` renders it into a STRING field:
    strings as they are, every other JSON value as its JSON text. Only the texts
    ``true`` and ``false`` and those starting with ``{`` or ``[`` can stand for
    another kind. For those few, ``message`` (a JSON array holding the object) is
    read again with the member declared as that kind, which a string is not.
    """
    def is_a(kind: str) -> Column:
        return F.from_json(message, f"array<struct<`{member}`: {kind}>>", STRICT_JSON)[0][member].isNotNull()

    return (
        F.when(raw.isin("true", "false"), F.when(~is_a("boolean"), raw))
        .when(raw.startswith("{"), F.when(~is_a("map<string, string>"), raw))
        .when(raw.startswith("["), F.when(~is_a("array<string>"), raw))
        .otherwise(raw)
    )
