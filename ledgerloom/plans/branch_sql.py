"""Specification SQL for the branch listing (DuckDB dialect)."""

from __future__ import annotations


def _left(v: str, w: int) -> str:
    return f"rpad(coalesce({v}, ''), greatest(length(coalesce({v}, '')), {w})::INTEGER, ' ')"


def _right(v: str, w: int) -> str:
    return f"lpad(coalesce({v}, ''), greatest(length(coalesce({v}, '')), {w})::INTEGER, ' ')"


BRANCH_LISTING = f"""SELECT brnbr, 1 AS line_no,
  {_right('CAST(brnbr AS VARCHAR)', 7)} || '  ' || {_left('brabbrv', 3)} || '  ' || {_left('brname', 20)}
  || '  ' || {_left('addr1', 35)} || '  ' || {_left('phone', 11)} || '  '
  || {_right('CAST(brstcode AS VARCHAR)', 3)} AS line
FROM branches
UNION ALL
SELECT brnbr, 2, repeat(' ', 45) || {_left('addr2', 35)} FROM branches
UNION ALL
SELECT brnbr, 3, repeat(' ', 45) || {_left('addr3', 35)} FROM branches"""

BRANCH_LISTING_REPORT = f"""WITH listing AS ({BRANCH_LISTING}),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY brnbr) - 1 AS r FROM listing)
SELECT r // 11 + 1 AS page, 3 * (r % 11) + line_no + 1 AS pos, line FROM ranked
UNION ALL
SELECT p, 1, 'BRANCH LISTING     PAGE : ' || p
FROM (SELECT unnest(range(1, (SELECT greatest(ceil(count(*) / 11), 1) FROM branches)::BIGINT + 1)) AS p)"""
