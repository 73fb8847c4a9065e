"""Specification SQL for the exception-report queries (DuckDB dialect).

The snapshot is the latest one found in either partitioned feed, as in the
jobs' default.  Page arithmetic follows the report's line budget: a header
takes the counter to 9, a page is full at 40, a name discrepancy prints two
lines.
"""

from __future__ import annotations

def _nulls(cols: list[str]) -> str:
    return ", ".join(f"NULL::VARCHAR AS {c}" for c in cols)


SNAPSHOT = """params AS (
  SELECT max(snap_date) AS snap
  FROM (SELECT snap_date FROM resign_notfound UNION ALL SELECT snap_date FROM resign_matched)
)"""

FEEDS = f"""nf AS (
  SELECT remarks, orgid, staffid, alias, hrname, custno,
         {_nulls(['custname', 'aliaskey', 'primsec', 'acctcode', 'acctnoc'])}
  FROM resign_notfound WHERE snap_date = (SELECT snap FROM params)
),
nd AS (
  SELECT '004 NAME DISCREPANCY     ' AS remarks, NULL::VARCHAR AS orgid, staffid, alias, hrname, custno,
         custname, aliaskey, primsec, acctcode, acctnoc
  FROM resign_matched WHERE snap_date = (SELECT snap FROM params) AND hrname <> custname
),
tg AS (
  SELECT '005 FAILED TO REMOVE TAG ' AS remarks, {_nulls(['orgid', 'staffid', 'alias', 'hrname'])}, custno,
         {_nulls(['custname', 'aliaskey', 'primsec', 'acctcode', 'acctnoc'])}
  FROM tag_errors
),
allrec AS (SELECT DISTINCT * FROM (SELECT * FROM nf UNION ALL SELECT * FROM nd UNION ALL SELECT * FROM tg)),
cons AS (
  SELECT row_number() OVER (ORDER BY remarks NULLS LAST, staffid NULLS LAST, alias NULLS LAST,
           acctnoc NULLS LAST, custno NULLS LAST, orgid NULLS LAST, hrname NULLS LAST,
           custname NULLS LAST, aliaskey NULLS LAST, primsec NULLS LAST, acctcode NULLS LAST) AS seq, *
  FROM allrec
)"""

GROUPS = """grp AS (
  SELECT remarks, count(*) AS records, min(seq) AS first_seq,
         CASE WHEN trim(remarks, ' ') = '004 NAME DISCREPANCY' THEN 2 ELSE 1 END AS height
  FROM cons GROUP BY remarks
),
g2 AS (
  SELECT *, CASE WHEN height = 2 THEN 16 ELSE 31 END AS per_page FROM grp
),
g3 AS (
  SELECT *, records // per_page + 1 AS group_pages FROM g2
),
g4 AS (
  SELECT *,
    coalesce(sum(group_pages) OVER (ORDER BY first_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS page_offset,
    first_seq = max(first_seq) OVER () AS is_last
  FROM g3
),
placed AS (
  SELECT c.*, g.height, g.per_page, g.page_offset, c.seq - g.first_seq + 1 AS rank,
         g.page_offset + (c.seq - g.first_seq) // g.per_page + 1 AS page
  FROM cons c JOIN g4 g ON c.remarks IS NOT DISTINCT FROM g.remarks
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _pad(c: str, w: int) -> str:
    v = f"coalesce({c}, '')"
    return f"rpad({v}, greatest(length({v}), {w})::INTEGER, ' ')"


NAME_DISCREPANCIES = _with(SNAPSHOT) + """SELECT '004 NAME DISCREPANCY     ' AS remarks, staffid, alias, hrname,
  custno, custname, aliaskey, primsec, acctcode, acctnoc
FROM resign_matched WHERE snap_date = (SELECT snap FROM params) AND hrname <> custname"""

CONSOLIDATED_EXCEPTIONS = _with(SNAPSHOT, FEEDS) + "SELECT * FROM cons"

EXCEPTION_PAGES = _with(SNAPSHOT, FEEDS, GROUPS) + "SELECT seq, remarks, rank, height, page FROM placed"

EXCEPTION_GROUP_TOTALS = _with(SNAPSHOT, FEEDS, GROUPS) + (
    "SELECT remarks, records, group_pages, page_offset + group_pages AS total_page FROM g4"
)

_DETAIL = " || ".join(
    _pad(c, w) for c, w in [("staffid", 10), ("alias", 16), ("hrname", 41), ("remarks", 26),
                            ("custno", 12), ("acctcode", 9), ("acctnoc", 20)]
)

EXCEPTION_REPORT_BODY = _with(SNAPSHOT, FEEDS, GROUPS) + f"""SELECT page, 7 + ((rank - 1) % per_page) * height AS pos,
  'detail' AS kind, {_DETAIL} AS line
FROM placed
UNION ALL
SELECT page, 8 + ((rank - 1) % per_page) * height, 'continuation', repeat(' ', 27) || {_pad('custname', 40)}
FROM placed WHERE height = 2
UNION ALL
SELECT page_offset + group_pages, 7 + (records % per_page) * height, 'blank', '' FROM g4
UNION ALL
SELECT page_offset + group_pages, 8 + (records % per_page) * height, 'total', 'TOTAL RECORDS = ' || records FROM g4
UNION ALL
SELECT page_offset + group_pages, 9 + (records % per_page) * height, 'blank', '' FROM g4 WHERE NOT is_last
UNION ALL
SELECT 1, 7 + i, 'banner', repeat(' ', 44) || CASE i
    WHEN 0 THEN repeat('*', 34) WHEN 4 THEN repeat('*', 34)
    WHEN 2 THEN '*' || repeat(' ', 7) || 'NO RECORDS TODAY' || repeat(' ', 9) || '*'
    ELSE '*' || repeat(' ', 32) || '*' END
FROM range(5) t(i) WHERE (SELECT count(*) FROM cons) = 0"""

EXCEPTION_TOTALS_ALL_SNAPSHOTS = f"""WITH snaps AS (
  SELECT DISTINCT snap_date FROM (SELECT snap_date FROM resign_notfound UNION ALL SELECT snap_date FROM resign_matched)
),
allrec AS (
  SELECT DISTINCT * FROM (
    SELECT snap_date, remarks, orgid, staffid, alias, hrname, custno,
           {_nulls(['custname', 'aliaskey', 'primsec', 'acctcode', 'acctnoc'])}
    FROM resign_notfound
    UNION ALL
    SELECT snap_date, '004 NAME DISCREPANCY     ', NULL, staffid, alias, hrname, custno,
           custname, aliaskey, primsec, acctcode, acctnoc
    FROM resign_matched WHERE hrname <> custname
    UNION ALL
    SELECT s.snap_date, '005 FAILED TO REMOVE TAG ', NULL, NULL, NULL, NULL, t.custno, NULL, NULL, NULL, NULL, NULL
    FROM snaps s CROSS JOIN tag_errors t
  )
),
grp AS (
  SELECT snap_date, remarks, count(*) AS records,
         CASE WHEN trim(remarks, ' ') = '004 NAME DISCREPANCY' THEN 16 ELSE 31 END AS per_page
  FROM allrec GROUP BY snap_date, remarks
),
g2 AS (SELECT *, records // per_page + 1 AS group_pages FROM grp)
SELECT snap_date, remarks, records, group_pages,
  sum(group_pages) OVER (PARTITION BY snap_date ORDER BY remarks NULLS LAST ROWS UNBOUNDED PRECEDING) AS total_page
FROM g2"""

FEED_SNAPSHOT_COUNTS = """SELECT 'resign_notfound' AS feed, snap_date, sum(n) AS "rows", count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM resign_notfound GROUP BY ALL) GROUP BY snap_date
UNION ALL
SELECT 'resign_matched', snap_date, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM resign_matched GROUP BY ALL) GROUP BY snap_date"""

EXCEPTIONS_BY_BRANCH = _with(SNAPSHOT) + """, counts AS (
  SELECT orgid, count(*) AS staff_rows, count(DISTINCT nullif(staffid, '')) AS distinct_staff
  FROM resign_notfound WHERE snap_date = (SELECT snap FROM params) GROUP BY orgid
)
SELECT c.orgid, b.brnbr, b.brabbrv, b.brname,
  CASE lpad(CAST(b.brstcode AS VARCHAR), 2, '0') WHEN '01' THEN 'JOH' WHEN '02' THEN 'KED' WHEN '03' THEN 'KEL'
    WHEN '04' THEN 'MEL' WHEN '05' THEN 'NEG' WHEN '06' THEN 'PAH' WHEN '07' THEN 'PUL' WHEN '08' THEN 'PRK'
    WHEN '09' THEN 'PER' WHEN '10' THEN 'SAB' WHEN '11' THEN 'SAR' WHEN '12' THEN 'SEL' WHEN '13' THEN 'TER'
    WHEN '14' THEN 'KUL' WHEN '15' THEN 'LAB' WHEN '16' THEN 'PUT' END AS state_code,
  c.staff_rows, c.distinct_staff
FROM counts c LEFT JOIN branches b ON c.orgid = lpad(CAST(b.brnbr AS VARCHAR), 7, '0')"""

RECURRING_EXCEPTION_STAFF = """SELECT 'resign_notfound' AS feed, staffid, count(DISTINCT snap_date) AS snapshots,
  min(snap_date) AS first_snap, max(snap_date) AS last_snap, count(*) AS "rows"
FROM resign_notfound WHERE staffid <> '' GROUP BY staffid
UNION ALL
SELECT 'resign_matched', staffid, count(DISTINCT snap_date), min(snap_date), max(snap_date), count(*)
FROM resign_matched WHERE staffid <> '' GROUP BY staffid"""

EXCEPTION_MONTH_CHANGES = """WITH dates AS (
  SELECT snap_date FROM resign_notfound UNION SELECT snap_date FROM resign_matched
), snaps AS (SELECT max(snap_date) AS s, (SELECT max(snap_date) FROM dates WHERE snap_date < (SELECT max(snap_date) FROM dates)) AS b FROM dates),
found AS (
  SELECT trim(coalesce(remarks, ''), ' ') AS remarks, trim(staffid, ' ') AS staffid, snap_date FROM resign_notfound
  UNION ALL
  SELECT '004 NAME DISCREPANCY', trim(staffid, ' '), snap_date FROM resign_matched WHERE hrname <> custname
), pairs AS (
  SELECT remarks, staffid, bool_or(snap_date = s) AS now, bool_or(snap_date = b) AS was
  FROM found, snaps WHERE staffid <> '' AND (snap_date = s OR snap_date = b) GROUP BY ALL
)
SELECT remarks, staffid, CASE WHEN now AND was THEN 'open' WHEN now THEN 'new' ELSE 'resolved' END AS status FROM pairs"""
