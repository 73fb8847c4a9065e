"""Random dirty extracts and master files: the Spark jobs and the specification
SQL must agree on every example."""

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.plans import address_sql
from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M
from conftest import rows

# Made-up values for the test: a few towns (one longer than 25), postcodes,
# state ids (blank, excluded, unknown), customer numbers and references.
TOWNS = st.sampled_from([None, "", "IPOH", "IPOH  ", "ipoh", "KAMPUNG BARU", "TAMAN BUKIT INDAH JAYA BARAT",
                         "KAMPUNG BÄRU", "  PEKAN", "TAMAN SERI ÉMAS JAYA BARU UTARA"])
POSTCODES = st.sampled_from([None, "", "30000", "30001", "4100"])
STATES = st.sampled_from([None, "", "  ", "08", "17", "99", "01", " 8"])
CUSTNOS = st.sampled_from([None, "", "   ", "00100000001", "00100000002"])
REFS = st.sampled_from([None, 0, 42, 43, 44, -5])

SLOT = st.tuples(CUSTNOS, TOWNS, POSTCODES, STATES, REFS)
RECORD = st.lists(SLOT, min_size=5, max_size=5)
MASTER = st.tuples(
    st.sampled_from(["00000000042", "00000000043", "00000000000", "-0000000005", ""]),
    st.sampled_from(["IPOH", "ipoh", "KAMPUNG BARU", "TAMAN BUKIT INDAH JAYA BA", ""]),
    st.sampled_from(["PRK", "JOH", ""]),
    st.sampled_from(["30000", "30001", ""]),
    st.sampled_from(["MALAYSIA", "", "SINGAPORE"]),
    st.booleans(),
    st.sampled_from(["08", "01", "17", "", "99"]),
)


def master_line(addref, city, statex, zip_, country, short, stateid) -> str:
    line = [" "] * 292
    for value, start, width in [("00100000001", 1, 11), (addref, 13, 11), (city, 244, 25), (statex, 269, 3),
                                (stateid, 272, 2), (zip_, 274, 5), (country, 283, 10)]:
        line[start - 1:start - 1 + width] = list(value[:width].ljust(width))
    text = "".join(line)
    return text[:120] if short else text.rstrip(" ")


def write(folder, records, masters):
    cols = {"rec_no": [i * 3 for i in range(len(records))]}
    for i in range(1, 6):
        for j, name in enumerate(["custno", "town", "postcode", "state_id", "addref"]):
            cols[f"{name}{i}"] = [r[i - 1][j] for r in records]
    schema = pa.schema([("rec_no", pa.int64())] + [
        (f"{n}{i}", pa.int64() if n == "addref" else pa.string())
        for i in range(1, 6) for n in ["custno", "town", "postcode", "state_id", "addref"]])
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, "acct_extract.parquet"))
    lines = [master_line(*m) if isinstance(m, tuple) else m for m in masters]
    pq.write_table(pa.table({"line_no": list(range(1, len(lines) + 1)), "line": lines},
                            schema=pa.schema([("line_no", pa.int64()), ("line", pa.string())])),
                   os.path.join(folder, "address_master.parquet"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=12),
       st.lists(st.one_of(MASTER, st.sampled_from(["", "     "])), max_size=8))
def test_policies_agree_with_sql(spark, records, masters):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, records, masters)
    con = duckdb.connect()
    for name in ["acct_extract", "address_master"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    wide = A.read_extract(spark, folder)
    parsed = M.parse_master(M.read_master(spark, folder))
    keyed = A.updates_keyed(A.flatten_slots(wide), parsed)
    relational = A.updates_relational(wide, parsed)
    lines = M.read_master(spark, folder)
    for got, sql in [
        (parsed, address_sql.PARSED_MASTER),
        (M.first_per_addref(parsed), address_sql.MASTER_FIRST_LINES),
        (M.distinct_versions(parsed), address_sql.MASTER_VERSIONS),
        (M.quality_profile(lines), address_sql.MASTER_QUALITY_PROFILE),
        (M.state_mismatches(parsed), address_sql.MASTER_STATE_MISMATCH),
        (A.slot_profile(wide), address_sql.EXTRACT_SLOT_PROFILE),
        (A.conflicting_addresses(A.flatten_slots(wide)), address_sql.CONFLICTING_EXTRACT_ADDRESSES),
        (A.flat_lines(A.flatten_slots(wide)), address_sql.FLAT_LINES_ORIGINAL),
        (A.flat_lines_padded(A.flatten_slots_as_stored(wide)), address_sql.FLAT_LINES_REWRITE),
        (A.update_lines(keyed), address_sql.KEYED_UPDATE_LINES),
        (A.update_lines_padded(relational), address_sql.RELATIONAL_UPDATE_LINES),
        (A.run_flat_file_roundtrip(spark, folder, out=f"{folder}/roundtrip"), address_sql.FLAT_FILE_ROUNDTRIP),
        (A.updates_keyed(A.flatten_slots(wide), parsed), address_sql.KEYED_ADDRESS_UPDATES),
        (A.updates_relational(wide, parsed), address_sql.RELATIONAL_ADDRESS_UPDATES),
        (A.control_totals(A.flatten_slots(wide), M.read_master(spark, folder),
                          A.updates_keyed(A.flatten_slots(wide), parsed)), address_sql.UPDATE_CONTROL_TOTALS),
    ]:
        assert rows(got) == sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
