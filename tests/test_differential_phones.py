"""Random phone unloads with impossible and missing date parts: the
anniversary jobs agree with the specification SQL on every example."""

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from ledgerloom.plans import phone_sql
from ledgerloom.plans import phones as P
from conftest import rows

# Made-up phone records for the test.
YEARS = st.sampled_from([None, 0, 98, 1999, 2000, 2020, 2023, 2024, 2025])
MONTHS = st.sampled_from([None, 0, 1, 2, 3, 4, 12, 13])
DAYS = st.sampled_from([None, 0, 1, 28, 29, 30, 31])
TEXT = st.sampled_from([None, "", "A", "0123-456"])
ROW = st.tuples(st.sampled_from(["00090000001", "00100000002", "00100000003"]), TEXT, YEARS, MONTHS, DAYS)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@example([("00090000001", None, 98, 1, 1)])
@example([("00090000001", None, 1, 1, 5)])
@given(st.lists(ROW, min_size=1, max_size=80).filter(
    lambda rs: any(y and m and d and 1 <= m <= 12 and 1 <= d <= 28 and y >= 1 for _, _, y, m, d in rs)))
def test_anniversary_jobs_agree_with_sql(spark, phone_rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = {c: [] for c in P.PHONE_COLUMNS}
    for custno, text, y, m, d in phone_rows:
        for c in P.PHONE_COLUMNS:
            cols[c].append({"custno": custno, "updtyy": y, "updtmm": m, "updtdd": d}.get(c, text))
    schema = pa.schema([(c, pa.int32() if c in ("updtyy", "updtmm", "updtdd") else pa.string())
                        for c in P.PHONE_COLUMNS])
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, "phone_records.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW phone_records AS SELECT * FROM read_parquet('{folder}/phone_records.parquet')")
    for got, sql in [
        (P.run_anniversary_reset(spark, folder), phone_sql.ANNIVERSARY_RESET),
        (P.run_anniversary_backfill(spark, folder), phone_sql.ANNIVERSARY_BACKFILL),
        (P.quarantine(P.read_phones(spark, folder)), phone_sql.PHONE_DATE_QUARANTINE),
        (P.run_duplicate_phone_records(spark, folder), phone_sql.DUPLICATE_PHONE_RECORDS),
    ]:
        assert rows(got) == sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)

