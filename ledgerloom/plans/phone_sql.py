"""Specification SQL for the phone-record queries (DuckDB dialect).

The batch date is the latest valid last-update date in the unload, as in the
jobs' default; the backfill covers the 31 days ending there.
"""

from __future__ import annotations

_COLUMNS = (
    "bankno, applcode, custno, phonetype, phonepac, phoneprev, indorg, firstdate, promptno, "
    "promtsource, promptdate, prompttime, updsource, updtyy, updtmm, updtdd, updtime, updoper, "
    "trxapplcode, trxapplno, newphone"
)

VALID_DATES = """p AS (
  SELECT *,
    coalesce(updtyy BETWEEN 1 AND 9999 AND updtmm BETWEEN 1 AND 12 AND updtdd >= 1 AND updtdd <=
      CASE WHEN updtmm IN (1, 3, 5, 7, 8, 10, 12) THEN 31
           WHEN updtmm IN (4, 6, 9, 11) THEN 30
           WHEN (updtyy % 4 = 0 AND updtyy % 100 <> 0) OR updtyy % 400 = 0 THEN 29
           ELSE 28 END, FALSE) AS ok
  FROM phone_records
),
batch AS (SELECT max(make_date(updtyy, updtmm, updtdd)) AS b FROM p WHERE ok)"""

_RESET = """bankno, applcode, custno, phonetype, phonepac, phoneprev, indorg, firstdate, '0' AS promptno,
  promtsource, promptdate, prompttime, updsource, make_date(updtyy, updtmm, updtdd) AS upddate,
  updtime, updoper, trxapplcode, trxapplno, newphone AS phonenew"""

ANNIVERSARY_RESET = f"""WITH {VALID_DATES}
SELECT {_RESET}
FROM p, batch
WHERE ok AND updtmm = month(b) AND updtdd = day(b) AND updtyy < year(b)"""

ANNIVERSARY_PREVIEW = f"""WITH {VALID_DATES}, reset AS (
  SELECT {_RESET}
  FROM p, batch
  WHERE ok AND updtmm = month(b) AND updtdd = day(b) AND updtyy < year(b)
)
SELECT * FROM reset
ORDER BY custno, bankno NULLS FIRST, applcode NULLS FIRST, phonetype NULLS FIRST, phonepac NULLS FIRST,
  phoneprev NULLS FIRST, indorg NULLS FIRST, firstdate NULLS FIRST, promptno NULLS FIRST,
  promtsource NULLS FIRST, promptdate NULLS FIRST, prompttime NULLS FIRST, updsource NULLS FIRST,
  upddate NULLS FIRST, updtime NULLS FIRST, updoper NULLS FIRST, trxapplcode NULLS FIRST,
  trxapplno NULLS FIRST, phonenew NULLS FIRST
LIMIT 500"""

ANNIVERSARY_BACKFILL = f"""WITH {VALID_DATES},
days AS (
  SELECT CAST(unnest(generate_series((SELECT b FROM batch) - INTERVAL 30 DAY, (SELECT b FROM batch),
                                     INTERVAL 1 DAY)) AS DATE) AS batch_date
)
SELECT d.batch_date, {_RESET}
FROM p JOIN days d
  ON p.ok AND updtmm = month(d.batch_date) AND updtdd = day(d.batch_date) AND updtyy < year(d.batch_date)"""

PHONE_DATE_QUARANTINE = f"""WITH {VALID_DATES}
SELECT {_COLUMNS},
  CASE WHEN updtyy IS NULL OR updtmm IS NULL OR updtdd IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM p WHERE NOT ok"""

DUPLICATE_PHONE_RECORDS = f"""SELECT {_COLUMNS}, count(*) AS copies
FROM phone_records GROUP BY ALL HAVING count(*) > 1"""

PHONE_UPDATE_PROFILE = f"""WITH {VALID_DATES}
SELECT updtyy AS update_year, updsource, count(*) AS records, count(DISTINCT custno) AS customers,
  count(*) FILTER (WHERE NOT ok) AS invalid_dates
FROM p GROUP BY updtyy, updsource"""

CURRENT_PHONE_NUMBERS = f"""WITH {VALID_DATES}, usable AS (
  SELECT trim(custno, ' ') AS custno, trim(phonetype, ' ') AS phonetype, trim(phonepac, ' ') AS phone,
    make_date(updtyy, updtmm, updtdd) AS upddate, updtime
  FROM p WHERE ok AND trim(phonepac, ' ') <> ''
)
SELECT custno, phonetype, phone, upddate FROM usable
QUALIFY row_number() OVER (PARTITION BY custno, phonetype ORDER BY upddate DESC, updtime DESC NULLS LAST, phone DESC) = 1"""
