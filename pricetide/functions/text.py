"""String column expressions used when cleaning published files and labelling output.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of every text field: space, tab, line feed,
# carriage return, NUL and vertical tab.
TRIM_CHARACTERS = " \t\n\r\x00\x0b"

_TRAILING_BLANKS = "[ \t\n\r\u0000\u000b]+$"

# Separators after which a display name starts a capitalised word.
_WORD_OR_SEPARATOR = "[^ \\-/()]+|[ \\-/()]"


def clean(col: Column | str) -> Column:
    """Trim the blank characters of TRIM_CHARACTERS from both ends."""
    return F.btrim(_c(col), F.lit(TRIM_CHARACTERS))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or NULL when it is empty or NULL."""
    return F.nullif(clean(col), F.lit(""))


def clip(col: Column | str, limit: int) -> Column:
    """Cut text to its first `limit` characters, then drop trailing blanks."""
    return F.regexp_replace(F.left(_c(col), F.lit(limit)), _TRAILING_BLANKS, "")


def optional_text(col: Column | str, limit: int) -> Column:
    """Trimmed text cut to `limit` characters; empty or NULL becomes NULL."""
    return F.nullif(clip(blank_to_null(col), limit), F.lit(""))


def display_name(col: Column | str) -> Column:
    """Lower-case a name, then upper-case the first letter after every separator.

    Separators are space, hyphen, slash and both parentheses, so
    'IKAN SEGAR - GRED A/B (BESAR)' becomes 'Ikan Segar - Gred A/B (Besar)'.
    """
    pieces = F.regexp_extract_all(F.lower(_c(col)), F.lit(_WORD_OR_SEPARATOR), 0)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.left(p, F.lit(1))), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def scope_of(state: Column | str) -> Column:
    """Watch scope: the state as given, NULL (national) when it is NULL or empty."""
    return F.when(_c(state) == "", F.lit(None).cast("string")).otherwise(_c(state))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
