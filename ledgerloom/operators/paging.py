"""Pages for records of any height.

A report fills pages line by line, so where a record stands depends on all before it.  To place
records in parallel, every run of neighbouring records becomes a function: from the lines already used on the
page where it starts to the pages it fills and the lines it leaves used.  There are only as many starts as
a page has lines.  The functions of neighbouring runs are combined into those of longer ones, until one stands
for the whole group; going back down gives each run its true start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir

#: Records, or functions, that one row holds.
RUN = 128


def _state(used: Column, pages: Column) -> Column:
    return F.struct(used.cast("int").alias("used"), pages.cast("long").alias("pages"))


def _after_record(state: Column, height: Column, capacity: int) -> Column:
    """A record is never split: it may pass the page's end, and then the next page starts."""
    used = state["used"] + height
    return F.when(used >= capacity, _state(F.lit(0), state["pages"] + 1)).otherwise(_state(used, state["pages"]))


def _after_run(state: Column, move: Column) -> Column:
    end = F.get(move, state["used"])
    return _state(end["used"], state["pages"] + end["pages"])


def _every_start(capacity: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(capacity - 1)), lambda used: _state(used, F.lit(0)))


def _with_starts(runs: DataFrame, after) -> DataFrame:
    """Each member of the runs (``start`` is the run's) with the state it starts from."""
    states = F.aggregate("members", F.array("start"), lambda seen, m: F.concat(seen, F.array(after(F.element_at(seen, -1), m))))
    return runs.select("group", F.inline(F.arrays_zip(F.col("members").alias("member"), F.slice(states, F.lit(1), F.size("members")).alias("start"))))


def place_on_pages(records: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Place records on pages of ``capacity`` lines; every group starts on a page of its own.

    ``records`` has ``group`` (not NULL), ``rank`` (from 0, without gaps), ``height`` (lines, 1 at least) and ``record``.
    Returns them with the number of ``pages`` that the group has filled before and the lines
    ``used`` on the record's page, and both for the end of each group."""
    shared_dir(records.sparkSession)
    runs = records.groupBy("group", F.floor(F.col("rank") / RUN).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "height", "record"))).alias("members")).checkpoint()
    move = F.aggregate("members", _every_start(capacity), lambda f, m: F.transform(f, lambda s: _after_record(s, m["height"], capacity)))
    levels = [runs.select("group", "run", move.alias("move")).checkpoint()]
    while (levels[-1].agg(F.max("run")).first()[0] or 0) > 0:
        longer = levels[-1].groupBy("group", F.floor(F.col("run") / RUN).alias("up")).agg(
            F.array_sort(F.collect_list(F.struct("run", "move"))).alias("members"))
        move = F.aggregate("members", _every_start(capacity), lambda f, m: F.transform(f, lambda s: _after_run(s, m["move"])))
        levels.append(longer.select("group", F.col("up").alias("run"), "members", move.alias("move")).checkpoint())
    ends = levels[-1].select("group", F.get("move", F.lit(0)).alias("end")).select("group", "end.pages", "end.used")
    starts = levels[-1].select("group", "run", _state(F.lit(0), F.lit(0)).alias("start"))
    for level in reversed(levels[1:]):
        starts = _with_starts(level.join(starts, ["group", "run"]), lambda s, m: _after_run(s, m["move"])).select("group", "member.run", "start")
    placed = _with_starts(runs.join(starts, ["group", "run"]), lambda s, m: _after_record(s, m["height"], capacity))
    return placed.select("group", "member.rank", "member.height", "member.record", "start.pages", "start.used"), ends
