"""Column expressions that clean and compare the text typed into workbooks.

All but :func:`fold_name` are built-in Spark expressions, so they stay inside
whole-stage code generation. :func:`fold_name` needs Unicode compatibility
decomposition, which Spark SQL lacks; it is an Arrow-batched pandas UDF and the
callers apply it to distinct names only, never to every register cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.functions.folding import fold_series
from teachload.schema import NULL_TOKENS, PARTIAL_FLAG_TOKEN

# Every character that Python's str.isspace() accepts: the set str.strip()
# removes. Spark's plain trim() only removes the ASCII space.
UNICODE_WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_TOKEN_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def blank_to_null(c: Column | str) -> Column:
    """Null for a spreadsheet missing-value token, the text unchanged otherwise.

    Tokens match exactly and case-sensitively; a cell holding a single space
    or ``-`` is real text and stays. Given a column name, the test is parsed
    from one SQL expression rather than built literal by literal; either way
    Catalyst evaluates it with a hash set.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({_TOKEN_LIST_SQL}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(*NULL_TOKENS), c)


def nan_to_null(c: Column | str) -> Column:
    """Null for NaN, the number unchanged otherwise (0 and negatives included)."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def strip_unicode(c: Column | str) -> Column:
    """Removes leading and trailing Unicode whitespace (tabs, no-break spaces)."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def normalize_flag(c: Column | str) -> Column:
    """Flag text with surrounding Unicode whitespace removed, upper-cased."""
    return F.upper(strip_unicode(c))


def is_flagged(c: Column | str, token: str = PARTIAL_FLAG_TOKEN) -> Column:
    """True when the normalised flag equals the token; false (never null) for null."""
    return F.coalesce(normalize_flag(c) == F.lit(token), F.lit(False))


_fold_series = F.pandas_udf(fold_series, T.StringType())


def fold_name(c: Column | str) -> Column:
    """Column form of :func:`fold_text` (vectorised through Arrow)."""
    return _fold_series(_col(c))
