"""Column expressions used by the readers, checks and reports.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation on the executors.  The
``try_`` forms are used throughout because ANSI mode turns a failed plain
cast into an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers as a relational loader accepts them: optional blanks, an optional
# sign and decimal digits.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Plain decimal numbers: optional blanks and sign, digits, optional fraction.
_DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
# The two date layouts a month-first loader accepts, with four-digit years.
_MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_MICROS_PER_DAY = 86_400_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- numbers -----------------------------------------------------------------

def coerce_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, or NULL when the text is not one.

    Accepts surrounding blanks and a sign; rejects fractions, words, the empty
    string and values outside the 32-bit range.
    """
    c = col_of(c)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("int"))


def coerce_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``DECIMAL(precision, scale)``, rounding half away from zero.

    NULL when the text is no plain decimal number or the rounded value does
    not fit the precision (e.g. 123456789.00 for NUMERIC(10,2)).
    """
    c = col_of(c)
    wide = F.trim(c).try_cast("decimal(38,18)")
    rounded = F.round(wide, scale)
    return F.when(c.rlike(_DECIMAL_TEXT), rounded.try_cast(f"decimal({precision},{scale})"))


def coerce_numeric(c: Column | str, sql_type: str) -> Column:
    """Text to ``int`` or ``decimal(p,s)``; NULL when the text breaks the type.

    A NULL result from non-NULL text is how callers detect a violation.
    """
    if sql_type == "int":
        return coerce_int(c)
    if sql_type.startswith("decimal(") and sql_type.endswith(")"):
        precision, scale = (int(x) for x in sql_type[8:-1].split(","))
        return coerce_decimal(c, precision, scale)
    raise ValueError(f"not a numeric type: {sql_type}")


def coerce_char(c: Column | str, n: int) -> Column:
    """Text to CHAR(n): at most ``n`` characters once trailing blanks go,
    padded with blanks to exactly ``n``.  NULL when longer."""
    c = col_of(c)
    stripped = F.rtrim(c)
    return F.when(F.length(stripped) <= n, F.rpad(stripped, n, " "))


# -- dates and times ---------------------------------------------------------

def parse_date_mdy(c: Column | str) -> Column:
    """Month-first date text (``M/d/yyyy``) or ISO text (``yyyy-M-d``) to a date.

    Only four-digit years pass, and the date must exist (``2/30/2015`` is NULL).
    """
    c = col_of(c)
    return (F.when(c.rlike(_MDY_TEXT), F.try_to_date(c, "M/d/yyyy"))
            .when(c.rlike(_ISO_TEXT), F.try_to_date(c, "yyyy-M-d")))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(d), "month")


def trending_day(c: Column | str) -> Column:
    """A ``yy.dd.mm`` trending date to the date ``20yy-mm-dd``; NULL if invalid."""
    c = col_of(c)
    parts = F.regexp_extract(c, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{2})$", 0)
    iso = F.concat(F.lit("20"), F.substring(c, 1, 2), F.lit("-"),
                   F.substring(c, 7, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(parts != "", F.try_to_date(iso, "yyyy-MM-dd"))


def iso_instant(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text to a timestamp; NULL if it does not parse."""
    c = col_of(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


# -- names and text ----------------------------------------------------------

def table_from_filename(c: Column | str) -> Column:
    """Routing target of a data file name.

    Lower-cases the name, removes every ``.csv`` and then cuts the last ``_``
    with everything after it: ``Sales_2015-003.csv`` gives ``sales``.
    """
    base = F.replace(F.lower(col_of(c)), F.lit(".csv"), F.lit(""))
    return F.regexp_replace(base, r"_[^_]*$", "")


def split_tags(c: Column | str) -> Column:
    """Tags text ``"a"|"b"`` to an array of tags.

    Each piece loses one leading and one trailing double quote; the pieces
    ``[none]`` and the empty string are no tag.  NULL text gives NULL.
    """
    pieces = F.split(col_of(c), r"\|", -1)
    unquoted = F.transform(pieces, lambda p: F.regexp_replace(p, r'^"|"$', ""))
    return F.filter(unquoted, lambda t: ~t.isin("[none]", ""))


def sanitize_name(name: str) -> str:
    """A column name safe for a catalog: lower case, other symbols to ``_``."""
    out = []
    for ch in name.lower():
        out.append(ch if (ch.isascii() and ch.isalnum()) or ch == "_" else "_")
    return "".join(out)


# -- URLs --------------------------------------------------------------------

def url_form_decode(c: Column | str, plus_is_blank: bool = True) -> Column:
    """Decode a URL form value: ``+`` is a blank, ``%XX`` a byte, bytes are UTF-8.

    The value is returned unchanged when a ``%`` lacks two hex digits or the
    decoded bytes are not valid UTF-8.  Built from array and binary built-ins:
    each token becomes hex, the hex becomes bytes, the bytes a string.
    """
    c = col_of(c)
    plus = F.lit("20") if plus_is_blank else F.hex(F.lit("+"))
    tokens = F.regexp_extract_all(c, F.lit(r"(?s)%[0-9A-Fa-f]{2}|."), F.lit(0))
    hex_tokens = F.transform(
        tokens,
        lambda t: F.when((F.length(t) == 3) & t.startswith("%"), F.substring(t, 2, 2))
        .when(t == "+", plus)
        .otherwise(F.hex(t)),
    )
    decoded = F.unhex(F.array_join(hex_tokens, "")).cast("string")
    bad_escape = c.rlike(r"%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)")
    return F.when(bad_escape | ~F.is_valid_utf8(decoded), c).otherwise(decoded)


def percent_decode(c: Column | str) -> Column:
    """Undo percent-encoding of a path or file name (``+`` stays ``+``)."""
    return url_form_decode(c, plus_is_blank=False)
