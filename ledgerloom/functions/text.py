"""Text helpers for blank-padded record fields.

Record files hold text in fixed slots padded with spaces, and reports print
values in columns of a minimum width.  These helpers keep that formatting in
Spark expressions so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def spaces(n: int) -> Column:
    """A literal of ``n`` spaces."""
    return F.lit(" " * n)


def blank_if_null(c: Column | str, zero_as_blank: bool = False) -> Column:
    """Show a missing value as ''.  With ``zero_as_blank`` a numeric 0 is blank too."""
    c = as_col(c)
    if zero_as_blank:
        c = F.nullif(c, F.lit(0))
    return F.coalesce(c.cast("string"), F.lit(""))


def dot_as_blank(c: Column | str) -> Column:
    """A field holding a lone '.' reads as empty, the usual convention for missing text."""
    c = as_col(c)
    return F.when(c == F.lit("."), F.lit("")).otherwise(c)


def pad_right(c: Column | str, width: int) -> Column:
    """Left-align in at least ``width`` characters; longer values are kept whole."""
    c = as_col(c)
    return F.rpad(c, F.greatest(F.length(c), F.lit(width)), " ")


def pad_left(c: Column | str, width: int) -> Column:
    """Right-align in at least ``width`` characters; longer values are kept whole."""
    c = as_col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), " ")


def fit(c: Column | str, width: int) -> Column:
    """Pad with spaces or cut to exactly ``width`` characters."""
    return F.rpad(as_col(c), width, " ")


def zero_pad(n: Column | str, width: int = 11) -> Column:
    """An integer as ``width`` characters with leading zeros; negative values keep
    their sign in the first position.  NULL stays NULL."""
    n = as_col(n)
    return F.when(n.isNotNull(), F.format_string(f"%0{width}d", n))
