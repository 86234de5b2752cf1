"""Column helpers for money, integers, dates and JSON request bodies.

Request bodies arrive as JSON text in which numbers are sometimes strings. The
readers below take a JSON field already extracted as text (``from_json`` with
string fields keeps a number's text and a nested value's JSON) and turn it into
a typed value, or null when it is not usable. All arithmetic stays in
decimals, so no double rounding enters money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
BALANCE = T.DecimalType(22, 2)
_WIDE = T.DecimalType(38, 18)
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: Column | str) -> Column:
    """Round half up to cents and narrow to ``decimal(12,2)`` (null on overflow)."""
    return F.round(col_(c), 2).try_cast(MONEY)


def json_money(c: Column | str) -> Column:
    """A JSON number, or a string holding one, as ``decimal(12,2)`` rounded half up.

    Anything else (text, booleans, objects, values too large) is null.
    """
    return round_money(col_(c).try_cast(_WIDE))


def json_integer(c: Column | str) -> Column:
    """A JSON integer (or integral number, or a string holding one) as bigint, else null."""
    wide = col_(c).try_cast(_WIDE)
    return F.when(wide == F.floor(wide), wide.try_cast(T.LongType()))


def json_date(c: Column | str) -> Column:
    """A valid ISO ``yyyy-MM-dd`` date, else null."""
    text = col_(c)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object.

    The parser stops after the first value and ignores what follows. The text is
    therefore parsed inside brackets and inside braces: text after the object
    breaks one of the two or makes a second element. Only a field that no text
    has is asked for, so that no value has to be built.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    anything = "struct<`\u0001`:string>"
    listed = F.from_json(F.concat(F.lit("["), col_(text), F.lit("]")), f"array<{anything}>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), col_(text), F.lit("}")), f"struct<v:{anything}>", strict)
    # Named once, so that the text is parsed once for it.
    one_object = F.transform(listed, lambda x: x.isNotNull()) == F.array(F.lit(True))
    return F.coalesce(one_object & field["v"].isNotNull(), F.lit(False))


# The characters with the Unicode White_Space property, as a regex class that
# both Java regex and RE2 read the same way.
WHITE_SPACE = (r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, inner spaces kept."""
    return F.regexp_replace(col_(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def blank(c: Column | str) -> Column:
    """True for null or a string holding only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def zero_if_null(c: Column | str, dtype: T.DataType = MONEY) -> Column:
    return F.coalesce(col_(c), F.lit(0).cast(dtype))


def padded_number(prefix: str, number: Column | str, width: int) -> Column:
    """``prefix`` and the number left-padded with zeros to ``width`` digits, never cut."""
    n = col_(number).cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(n) >= width, n).otherwise(F.lpad(n, width, "0")))
