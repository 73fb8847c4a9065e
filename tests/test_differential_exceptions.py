"""Random exception feeds: consolidation, pages, totals and report body agree
with the specification SQL on every example."""

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.plans import exception_sql
from ledgerloom.plans import exceptions as X
from conftest import rows

# Made-up staff, names and remarks for the test.
SNAPS = st.sampled_from([dt.date(2026, 11, 30), dt.date(2026, 12, 31)])
REMARKS = st.sampled_from([None, "001 STAFF NOT A CUSTOMER", "001 STAFF NOT A CUSTOMER ", "002 NO CUSTOMER NUMBER",
                           "004 NAME DISCREPANCY     ", "zzz"])
TEXT = st.sampled_from([None, "", "S1", "S2", "Ali", "ALI", "Ali "])
NOT_FOUND = st.tuples(SNAPS, REMARKS, st.sampled_from([None, "0000001", ""]), TEXT, TEXT, TEXT, TEXT)
MATCHED = st.tuples(SNAPS, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, st.sampled_from(["P", "S"]), TEXT, TEXT)
TAGS = st.tuples(st.sampled_from([None, "00100000001", "00100000002"]))


def table(folder, name, cols, types, data):
    schema = pa.schema([(c, t) for c, t in zip(cols, types)])
    arrays = {c: [r[i] for r in data] for i, c in enumerate(cols)}
    pq.write_table(pa.table(arrays, schema=schema), os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NOT_FOUND, min_size=1, max_size=40), st.lists(MATCHED, max_size=60), st.lists(TAGS, max_size=40))
def test_exception_pipeline_agrees_with_sql(spark, not_found, matched, tags):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = pa.string()
    table(folder, "resign_notfound", ["snap_date", "remarks", "orgid", "staffid", "alias", "hrname", "custno"],
          [pa.date32()] + [s] * 6, not_found)
    table(folder, "resign_matched", ["snap_date", "staffid", "alias", "hrname", "custno", "custname", "aliaskey",
                                     "primsec", "acctcode", "acctnoc"], [pa.date32()] + [s] * 9, matched)
    table(folder, "tag_errors", ["custno"], [s], tags)
    con = duckdb.connect()
    for name in ["resign_notfound", "resign_matched", "tag_errors"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    numbered = X.run_consolidate_exceptions(spark, folder)
    for got, sql in [
        (numbered, exception_sql.CONSOLIDATED_EXCEPTIONS),
        (X.pages_table(numbered), exception_sql.EXCEPTION_PAGES),
        (X.totals_table(numbered), exception_sql.EXCEPTION_GROUP_TOTALS),
        (X.body_lines(numbered), exception_sql.EXCEPTION_REPORT_BODY),
        (X.run_exception_totals_all_snapshots(spark, folder), exception_sql.EXCEPTION_TOTALS_ALL_SNAPSHOTS),
    ]:
        assert rows(got) == sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
