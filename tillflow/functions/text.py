"""UTF-8 text from topic bytes, and full Unicode upper case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: Column | str = "value") -> Column:
    """Decode bytes as UTF-8, replacing each ill-formed sequence with U+FFFD.

    Casting binary to string keeps the bytes as they are; ``make_valid_utf8``
    then substitutes the replacement character for every maximal ill-formed
    subsequence.  Null stays null and empty stays empty.
    """
    return F.make_valid_utf8(_as_column(col).cast("string"))


def upper_text(col: Column | str = "value") -> Column:
    """Upper-case with Unicode full default case mapping, without locale.

    ``upper`` maps through the JVM's root-locale rules, so ``ß`` becomes
    ``SS``, the ``ﬁ`` ligature ``FI`` and dotless ``ı`` plain ``I``.
    """
    return F.upper(_as_column(col))
