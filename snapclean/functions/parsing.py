"""Strict number parsing.

Spark's own string casts accept more than a plain decimal (``77f``, ``0x1p3``, ``Infinity``)
and, with ANSI mode on, throw on anything else. The rules here first check that the text can
only be a signed decimal with an optional fraction and exponent, then ``try_cast`` it, so dirty
input gives null whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends: ASCII spaces, tabs and line breaks plus the Unicode
# space characters (the White_Space property).
WHITE_SPACE = (
    " \t\n\r\f\x0b\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Characters of a signed decimal with optional fraction and exponent (12, -3.5, .5, 7., 1e3).
_DECIMAL_CHARS = "0123456789.eE+-"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_decimal(c: Column, dtype: str = "double") -> Column:
    """Parse trimmed text as a decimal number of ``dtype`` (``float`` or ``double``); else null.

    Spark's cast accepts a signed decimal with optional fraction and exponent, but also
    ``Infinity``, ``NaN``, hex floats and a trailing ``f``/``d``. Each of those needs a character
    outside digits, ``.``, ``e``, ``E``, ``+`` and ``-``, so text made only of those characters
    casts exactly when it is a plain decimal. The check is a character translation, much cheaper
    per row than a regex.
    """
    t = trim_ws(c)
    plain = (F.translate(t, _DECIMAL_CHARS, "") == F.lit("")) & (t != F.lit(""))
    return F.when(plain, t.try_cast(dtype))


def parse_number_plain(c: Column, dtype: str = "float") -> Column:
    """Parse text as is: a thousands or decimal comma makes it unparsable (null)."""
    return parse_decimal(c, dtype)


def parse_number_grouped(c: Column, dtype: str = "double") -> Column:
    """Remove every comma, then parse: ``1,358`` gives 1358 and ``7,5`` gives 75."""
    return parse_decimal(F.replace(c, F.lit(","), F.lit("")), dtype)
