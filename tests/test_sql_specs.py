"""Every query with a specification SQL statement returns exactly the SQL's rows,
on the regular small tables and on the copy with nulls and repeated keys."""

import os

import duckdb
import pytest

from ledgerloom.plans import (
    address_sql, addresses, branch_sql, branches, exception_sql, exceptions, master, phone_sql, phones,
)
from conftest import rows

CASES = [
    (addresses.run_flatten_addresses, address_sql.FLATTENED_ADDRESSES),
    (addresses.run_flatten_addresses_rewrite, address_sql.FLATTENED_ADDRESSES_AS_STORED),
    (addresses.run_flat_lines_original, address_sql.FLAT_LINES_ORIGINAL),
    (addresses.run_flat_lines_rewrite, address_sql.FLAT_LINES_REWRITE),
    (master.run_parse_address_master, address_sql.PARSED_MASTER),
    (master.run_master_first_per_addref, address_sql.MASTER_FIRST_LINES),
    (master.run_distinct_master_versions, address_sql.MASTER_VERSIONS),
    (addresses.run_recode_flat_addresses, address_sql.RECODED_FIRST_EXTRACT_ROWS),
    (addresses.run_match_merge_addresses, address_sql.MATCH_MERGED_ADDRESSES),
    (addresses.run_address_updates_keyed, address_sql.KEYED_ADDRESS_UPDATES),
    (addresses.run_address_updates_relational, address_sql.RELATIONAL_ADDRESS_UPDATES),
    (addresses.run_update_lines_keyed, address_sql.KEYED_UPDATE_LINES),
    (addresses.run_update_lines_relational, address_sql.RELATIONAL_UPDATE_LINES),
    (addresses.run_address_update_control_totals, address_sql.UPDATE_CONTROL_TOTALS),
    (addresses.run_conflicting_extract_addresses, address_sql.CONFLICTING_EXTRACT_ADDRESSES),
    (addresses.run_extract_slot_profile, address_sql.EXTRACT_SLOT_PROFILE),
    (master.run_master_quality_profile, address_sql.MASTER_QUALITY_PROFILE),
    (addresses.run_address_policy_diff, address_sql.ADDRESS_POLICY_DIFF),
    (addresses.run_update_preview, address_sql.UPDATE_PREVIEW),
    (addresses.run_flat_file_roundtrip, address_sql.FLAT_FILE_ROUNDTRIP),
    (addresses.run_update_file_roundtrip, address_sql.UPDATE_FILE_ROUNDTRIP),
    (exceptions.run_name_discrepancies, exception_sql.NAME_DISCREPANCIES),
    (exceptions.run_consolidate_exceptions, exception_sql.CONSOLIDATED_EXCEPTIONS),
    (exceptions.run_exception_pages, exception_sql.EXCEPTION_PAGES),
    (exceptions.run_exception_group_totals, exception_sql.EXCEPTION_GROUP_TOTALS),
    (exceptions.run_exception_report_body, exception_sql.EXCEPTION_REPORT_BODY),
    (exceptions.run_exception_totals_all_snapshots, exception_sql.EXCEPTION_TOTALS_ALL_SNAPSHOTS),
    (exceptions.run_feed_snapshot_counts, exception_sql.FEED_SNAPSHOT_COUNTS),
    (phones.run_anniversary_reset, phone_sql.ANNIVERSARY_RESET),
    (phones.run_anniversary_preview, phone_sql.ANNIVERSARY_PREVIEW),
    (phones.run_anniversary_backfill, phone_sql.ANNIVERSARY_BACKFILL),
    (phones.run_phone_date_quarantine, phone_sql.PHONE_DATE_QUARANTINE),
    (phones.run_duplicate_phone_records, phone_sql.DUPLICATE_PHONE_RECORDS),
    (branches.run_branch_listing, branch_sql.BRANCH_LISTING),
    (exceptions.run_exceptions_by_branch, exception_sql.EXCEPTIONS_BY_BRANCH),
    (master.run_master_state_mismatch, address_sql.MASTER_STATE_MISMATCH),
    (exceptions.run_recurring_exception_staff, exception_sql.RECURRING_EXCEPTION_STAFF),
    (addresses.run_address_update_state_summary, address_sql.UPDATE_STATE_SUMMARY),
    (phones.run_phone_update_profile, phone_sql.PHONE_UPDATE_PROFILE),
    (phones.run_current_phone_numbers, phone_sql.CURRENT_PHONE_NUMBERS),
    (exceptions.run_exception_month_changes, exception_sql.EXCEPTION_MONTH_CHANGES),
    (branches.run_branch_listing_report, branch_sql.BRANCH_LISTING_REPORT),
]


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    got = rows(job(spark, root))
    want = sorted((tuple(r) for r in _duck(root).execute(sql).fetchall()), key=repr)
    assert got == want
