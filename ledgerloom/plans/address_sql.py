"""Specification SQL for the address jobs, written independently of the Spark code.

Each constant states in plain SQL (DuckDB dialect, tables as views named
after them) what one address query returns.  The test suite runs both and
compares the rows; the SQL is a specification, not an execution path.
"""

from __future__ import annotations


def _field(name: str, start: int, width: int) -> str:
    raw = f"trim(substring(coalesce(line, ''), {start}, {width}), ' ')"
    return f"CASE WHEN {raw} = '.' THEN '' ELSE {raw} END AS {name}"


_MASTER_FIELDS = [
    ("custno", 1, 11), ("addref", 13, 11), ("street", 229, 15), ("city", 244, 25),
    ("statex", 269, 3), ("stateid", 272, 2), ("zip", 274, 5), ("zip2", 279, 4), ("country", 283, 10),
]

_STATE_CASE = (
    "CASE {c} WHEN '01' THEN 'JOH' WHEN '02' THEN 'KED' WHEN '03' THEN 'KEL' WHEN '04' THEN 'MEL' "
    "WHEN '05' THEN 'NEG' WHEN '06' THEN 'PAH' WHEN '07' THEN 'PUL' WHEN '08' THEN 'PRK' "
    "WHEN '09' THEN 'PER' WHEN '10' THEN 'SAB' WHEN '11' THEN 'SAR' WHEN '12' THEN 'SEL' "
    "WHEN '13' THEN 'TER' WHEN '14' THEN 'KUL' WHEN '15' THEN 'LAB' WHEN '16' THEN 'PUT' ELSE {other} END"
)

SLOT_ROWS = "slots AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT rec_no, {i} AS slot, custno{i} AS custno, town{i} AS town, postcode{i} AS postcode, "
    f"state_id{i} AS state_id, addref{i} AS addref FROM acct_extract"
    for i in range(1, 6)
) + "\n)"

FLAT_ROWS = """flat AS (
  SELECT rec_no, slot,
         coalesce(trim(custno, ' '), '') AS custno,
         coalesce(trim(town, ' '), '') AS town,
         coalesce(trim(postcode, ' '), '') AS postcode,
         coalesce(trim(state_id, ' '), '') AS state_id,
         CASE WHEN addref IS NULL THEN '' ELSE printf('%011d', addref) END AS addref
  FROM slots
  WHERE trim(custno, ' ') <> ''
)"""

MASTER_ROWS = "mp AS (\n  SELECT line_no, " + ",\n         ".join(
    _field(*f) for f in _MASTER_FIELDS
) + "\n  FROM address_master\n)"

KEYED_ROWS = f"""ex AS (
  SELECT *, {_STATE_CASE.format(c='state_id', other="''")} AS state_code, 'MALAYSIA' AS country
  FROM flat WHERE state_id NOT IN ('17', '')
),
ex1 AS (
  SELECT * FROM ex QUALIFY row_number() OVER (PARTITION BY addref ORDER BY rec_no, slot) = 1
),
m1 AS (
  SELECT * FROM mp QUALIFY row_number() OVER (PARTITION BY addref ORDER BY line_no) = 1
),
merged AS (
  SELECT e.addref, e.custno, e.town, e.postcode, e.state_code, e.country,
         coalesce(m1.city, '') AS city, coalesce(m1.zip, '') AS zip,
         coalesce(m1.statex, '') AS statex, coalesce(m1.country, '') AS master_country,
         m1.addref IS NOT NULL AS in_master
  FROM ex1 e LEFT JOIN m1 ON e.addref = m1.addref
),
keyed AS (
  SELECT custno, addref, town, state_code, postcode, country, in_master
  FROM merged
  WHERE NOT (town = city AND postcode = zip AND state_code = statex AND country = master_country)
)"""

RELATIONAL_ROWS = f"""rx AS (
  SELECT custno, CASE WHEN addref IS NULL THEN NULL ELSE printf('%011d', addref) END AS addref,
         town, postcode, {_STATE_CASE.format(c='state_id', other='NULL')} AS state_code
  FROM slots
  WHERE custno <> '' AND state_id IS NOT NULL AND state_id NOT IN ('17', '  ')
),
mv AS (SELECT DISTINCT addref, city, statex, stateid, zip, zip2, country FROM mp),
relational AS (
  SELECT DISTINCT r.custno, r.addref, r.town, r.state_code, r.postcode, 'MALAYSIA' AS country
  FROM rx r JOIN mv ON r.addref = mv.addref
  WHERE (r.town IS NOT NULL AND r.town <> mv.city)
     OR (r.postcode IS NOT NULL AND r.postcode <> mv.zip)
     OR (r.state_code IS NOT NULL AND r.state_code <> mv.statex)
     OR ('MALAYSIA' <> mv.country)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FLATTENED_ADDRESSES = _with(SLOT_ROWS, FLAT_ROWS) + "SELECT * FROM flat"

FLATTENED_ADDRESSES_AS_STORED = _with(SLOT_ROWS) + (
    "SELECT rec_no, slot, custno, town, postcode, state_id, addref FROM slots WHERE custno <> ''"
)

FLAT_LINES_ORIGINAL = _with(SLOT_ROWS, FLAT_ROWS) + """SELECT rec_no, slot,
  rpad(custno, 11, ' ') || rpad(town, 30, ' ') || ' ' || rpad(postcode, 5, ' ')
  || rpad(state_id, 2, ' ') || rpad(addref, 11, ' ') || repeat(' ', 140) AS line
FROM flat"""

FLAT_LINES_REWRITE = _with(SLOT_ROWS) + """SELECT rec_no, slot,
  rpad(coalesce(custno, ''), greatest(length(coalesce(custno, '')), 11)::INTEGER, ' ')
  || rpad(coalesce(town, ''), greatest(length(coalesce(town, '')), 30)::INTEGER, ' ')
  || rpad(coalesce(postcode, ''), greatest(length(coalesce(postcode, '')), 5)::INTEGER, ' ')
  || rpad(coalesce(state_id, ''), greatest(length(coalesce(state_id, '')), 2)::INTEGER, ' ')
  || CASE WHEN addref IS NULL THEN repeat(' ', 11) ELSE printf('%011d', addref) END AS line
FROM slots WHERE custno <> ''"""

PARSED_MASTER = _with(MASTER_ROWS) + "SELECT * FROM mp"

MASTER_FIRST_LINES = _with(MASTER_ROWS) + """SELECT addref, line_no, custno, city, statex, stateid, zip, zip2, country
FROM mp QUALIFY row_number() OVER (PARTITION BY addref ORDER BY line_no) = 1"""

MASTER_VERSIONS = _with(MASTER_ROWS) + (
    "SELECT DISTINCT addref, city, statex, stateid, zip, zip2, country FROM mp"
)

RECODED_FIRST_EXTRACT_ROWS = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + (
    "SELECT addref, rec_no, slot, custno, town, postcode, state_id, state_code, country FROM ex1"
)

MATCH_MERGED_ADDRESSES = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + "SELECT * FROM merged"

KEYED_ADDRESS_UPDATES = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + "SELECT * FROM keyed"

RELATIONAL_ADDRESS_UPDATES = _with(SLOT_ROWS, MASTER_ROWS, RELATIONAL_ROWS) + "SELECT * FROM relational"

KEYED_UPDATE_LINES = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + """SELECT addref,
  rpad(custno, 11, ' ') || rpad(addref, 11, ' ') || rpad(town, 25, ' ') || rpad(state_code, 3, ' ')
  || rpad(postcode, 5, ' ') || rpad(country, 10, ' ') || repeat(' ', 135) AS line
FROM keyed"""

RELATIONAL_UPDATE_LINES = _with(SLOT_ROWS, MASTER_ROWS, RELATIONAL_ROWS) + """SELECT *,
  rpad(coalesce(custno, ''), greatest(length(coalesce(custno, '')), 11)::INTEGER, ' ')
  || rpad(coalesce(addref, ''), greatest(length(coalesce(addref, '')), 11)::INTEGER, ' ')
  || rpad(coalesce(town, ''), greatest(length(coalesce(town, '')), 25)::INTEGER, ' ')
  || rpad(coalesce(state_code, ''), greatest(length(coalesce(state_code, '')), 3)::INTEGER, ' ')
  || rpad(coalesce(postcode, ''), greatest(length(coalesce(postcode, '')), 5)::INTEGER, ' ')
  || rpad(country, 10, ' ') AS line
FROM relational"""

UPDATE_CONTROL_TOTALS = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + """SELECT * FROM (VALUES
  ('flattened', (SELECT count(*) FROM flat)),
  ('after_state_filter', (SELECT count(*) FROM ex)),
  ('after_first_per_key', (SELECT count(DISTINCT addref) FROM ex)),
  ('master_lines', (SELECT count(*) FROM address_master)),
  ('master_keys', (SELECT count(DISTINCT addref) FROM mp)),
  ('updates', (SELECT count(*) FROM keyed)),
  ('updates_not_in_master', (SELECT count(*) FROM keyed WHERE NOT in_master))
) AS t(stage, "rows")"""

CONFLICTING_EXTRACT_ADDRESSES = _with(SLOT_ROWS, FLAT_ROWS) + """SELECT addref, count(*) AS occurrences,
  count(DISTINCT (town, postcode, state_id)) AS versions
FROM flat WHERE addref <> ''
GROUP BY addref HAVING count(DISTINCT (town, postcode, state_id)) > 1"""

EXTRACT_SLOT_PROFILE = _with(SLOT_ROWS) + """SELECT slot,
  count(*) FILTER (WHERE trim(custno, ' ') <> '') AS occupied,
  count(*) FILTER (WHERE regexp_full_match(custno, ' +')) AS space_custno,
  count(*) FILTER (WHERE trim(custno, ' ') <> '' AND addref IS NULL) AS missing_addref,
  count(*) FILTER (WHERE trim(custno, ' ') <> ''
                   AND (state_id IS NULL OR trim(state_id, ' ') IN ('', '17'))) AS excluded_state,
  count(*) FILTER (WHERE trim(custno, ' ') <> '' AND state_id IS NOT NULL AND trim(state_id, ' ') <> ''
                   AND trim(state_id, ' ') NOT IN ('01','02','03','04','05','06','07','08','09',
                                                  '10','11','12','13','14','15','16','17')) AS unmapped_state
FROM slots GROUP BY slot"""

MASTER_QUALITY_PROFILE = _with(MASTER_ROWS) + """, lines AS (
  SELECT coalesce(a.line, '') AS line, mp.* FROM address_master a JOIN mp USING (line_no)
)
SELECT count(*) AS lines,
  count(*) FILTER (WHERE trim(line, ' ') = '') AS empty_lines,
  count(*) FILTER (WHERE length(line) < 292) AS short_lines,
  (SELECT count(*) FROM (SELECT addref FROM mp WHERE addref <> '' GROUP BY addref HAVING count(*) > 1)) AS duplicate_keys,
  count(*) FILTER (WHERE trim(line, ' ') <> '' AND statex = '') AS blank_statex,
  count(*) FILTER (WHERE trim(line, ' ') <> '' AND country = '') AS blank_country
FROM lines"""

ADDRESS_POLICY_DIFF = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS, RELATIONAL_ROWS) + """SELECT
  coalesce(k.addref, r.addref) AS addref, k.addref IS NOT NULL AS keyed, coalesce(r.n, 0) AS relational_rows
FROM (SELECT DISTINCT addref FROM keyed) k
FULL JOIN (SELECT addref, count(*) AS n FROM relational GROUP BY addref) r ON k.addref = r.addref"""

UPDATE_PREVIEW = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY addref) AS rank, * FROM keyed
) WHERE rank <= 50"""

FLAT_FILE_ROUNDTRIP = _with(SLOT_ROWS, FLAT_ROWS) + """SELECT rec_no, slot,
  trim(substring(custno, 1, 11), ' ') AS custno, trim(substring(town, 1, 30), ' ') AS town,
  trim(substring(postcode, 1, 5), ' ') AS postcode, trim(substring(state_id, 1, 2), ' ') AS state_id,
  trim(substring(addref, 1, 11), ' ') AS addref
FROM flat"""

UPDATE_FILE_ROUNDTRIP = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + """SELECT
  trim(substring(custno, 1, 11), ' ') AS custno, trim(substring(addref, 1, 11), ' ') AS addref,
  trim(substring(town, 1, 25), ' ') AS town, trim(substring(state_code, 1, 3), ' ') AS state_code,
  trim(substring(postcode, 1, 5), ' ') AS postcode, trim(substring(country, 1, 10), ' ') AS country
FROM keyed"""

MASTER_STATE_MISMATCH = _with(MASTER_ROWS) + f"""SELECT line_no, addref, stateid, statex,
  {_STATE_CASE.format(c='stateid', other='NULL')} AS expected_statex
FROM mp
WHERE {_STATE_CASE.format(c='stateid', other='NULL')} IS NOT NULL
  AND statex <> {_STATE_CASE.format(c='stateid', other='NULL')}"""

UPDATE_STATE_SUMMARY = _with(SLOT_ROWS, FLAT_ROWS, MASTER_ROWS, KEYED_ROWS) + """SELECT state_code,
  count(*) FILTER (WHERE NOT in_master) AS new_addresses,
  count(*) FILTER (WHERE in_master) AS changed_addresses,
  count(*) AS updates
FROM keyed GROUP BY state_code"""
