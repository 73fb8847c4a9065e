"""Random branch directories with missing, long and accented values: the
listing agrees with the specification SQL on every example."""

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.plans import branch_sql
from ledgerloom.plans import branches as B
from ledgerloom.sources.tables import read_table
from conftest import rows


# Made-up branch directories for the test.
BRANCH_TEXT = st.sampled_from([None, "", "KL", "KLCC", "JALAN SULTAN ISMAIL BANGUNAN ÉMAS TINGKAT 12", "03-2171"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(BRANCH_TEXT, BRANCH_TEXT, BRANCH_TEXT, BRANCH_TEXT, BRANCH_TEXT, BRANCH_TEXT,
                          st.sampled_from([None, 0, 7, 16, 123])), min_size=1, max_size=30))
def test_branch_listing_agrees_with_sql(spark, branch_rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["brabbrv", "brname", "addr1", "addr2", "addr3", "phone"]
    data = {"brnbr": [1000 + 37 * i for i in range(len(branch_rows))]}
    for j, c in enumerate(cols):
        data[c] = [r[j] for r in branch_rows]
    data["brstcode"] = [r[6] for r in branch_rows]
    schema = pa.schema([("brnbr", pa.int64())] + [(c, pa.string()) for c in cols] + [("brstcode", pa.int32())])
    pq.write_table(pa.table(data, schema=schema), os.path.join(folder, "branches.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW branches AS SELECT * FROM read_parquet('{folder}/branches.parquet')")
    got = rows(B.listing_lines(read_table(spark, folder, "branches")))
    assert got == sorted((tuple(r) for r in con.execute(branch_sql.BRANCH_LISTING).fetchall()), key=repr)
