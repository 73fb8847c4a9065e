"""What kind of difference a name discrepancy is: mere format, order, a part left out, abbreviation or spelling,
or different people."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import exceptions as X


def name_parts(name: str) -> Column:
    """The parts of a name in upper case, without spaces and full stops."""
    return F.filter(F.split(F.upper(name), "[ .]+"), lambda part: part != "")


def _has_all(whole: str, some: str) -> Column:
    """Whether a name has each part of another one at least as often."""
    count = lambda parts, x: F.size(F.filter(parts, lambda y: y == x))
    return F.forall(some, lambda x: count(F.col(whole), x) >= count(F.col(some), x))


def _paired(alike: Callable[[Column, Column], Column]) -> Column:
    """Whether the parts ``a`` and ``b`` can be paired one to one so that all pairs are alike.

    Part by part of ``a``, this keeps every set of parts of ``b`` that can be taken by then, as bits.  Of equal
    parts the first free one is taken, so repeated parts make no more sets."""
    bit = lambda j: F.call_function("shiftleft", F.lit(1).cast("long"), j)
    free = lambda taken, j: taken.bitwiseAND(bit(j)) == 0
    places = F.sequence(F.lit(0), F.size("b") - 1)

    def take(sets: Column, part: Column) -> Column:
        def ways(taken: Column) -> Column:
            usable = F.filter(places, lambda j: free(taken, j) & alike(part, F.get("b", j)) & ~F.exists(
                places, lambda i: (i < j) & free(taken, i) & (F.get("b", i) == F.get("b", j))))
            return F.transform(usable, lambda j: taken.bitwiseOR(bit(j)))
        return F.array_distinct(F.flatten(F.transform(sets, ways)))

    left = F.aggregate("a", F.array(F.lit(0).cast("long")), take)
    # A long has 63 bits for the parts; no name comes near.
    return F.when((F.size("a") == F.size("b")) & F.size("a").between(1, 62), F.size(left) > 0).otherwise(F.lit(False))


def discrepancy_kinds(discrepancies: DataFrame) -> DataFrame:
    """Each row's ``kind``, the first that holds: ``format`` (the same parts in the same order), ``order``, ``partial``
    (one name has all parts of the other), ``abbreviation`` (parts pair up so that one begins with the other),
    ``spelling`` (they pair up with one character's difference at most) or ``different``.  It is the same if the two
    names change places."""
    rows = discrepancies.withColumns({"a": name_parts("hrname"), "b": name_parts("custname")})
    begins = lambda x, y: F.startswith(x, y) | F.startswith(y, x)
    near = lambda x, y: F.call_function("levenshtein", x, y) <= 1
    kind = (F.when(F.col("a") == F.col("b"), "format")
            .when(F.sort_array("a") == F.sort_array("b"), "order")
            .when(((F.size("a") > 0) & _has_all("b", "a")) | ((F.size("b") > 0) & _has_all("a", "b")), "partial")
            .when(_paired(begins), "abbreviation")
            .when(_paired(near), "spelling")
            .otherwise("different"))
    return rows.select("staffid", "hrname", "custno", "custname", "acctnoc", kind.alias("kind"))


def run_name_discrepancy_kinds(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """The kind of every name discrepancy in one snapshot."""
    return discrepancy_kinds(X.run_name_discrepancies(spark, root, snap))
