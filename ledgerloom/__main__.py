"""Run one job from the command line.

    zip -r ledgerloom.zip ledgerloom
    spark-submit --py-files ledgerloom.zip ledgerloom/__main__.py address_updates_keyed /data/tables --out /data/out

or, on one machine, ``python -m ledgerloom <job> <root> --local 8 [--out FOLDER] [--show N]``.
The job reads its tables from ``root``, writes its files under ``--out`` (or a
new folder under ``spark.checkpoint.dir``) and prints the first rows of its
result.

Dated runs take ``--snap`` (the exception feeds' month), ``--report-date``, and ``--batch``
(the anniversary date) or ``--run-date``, whose batch is the day before.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from ledgerloom.functions.dates import batch_date
from ledgerloom.plans import addresses, apply_updates, branches, exceptions, master, phones, raw_extract
from ledgerloom.session import local_session
from ledgerloom.streaming import jobs as streaming

JOBS = {
    "flatten_addresses": addresses.run_flatten_addresses,
    "address_updates_keyed": addresses.run_address_updates_keyed,
    "address_updates_relational": addresses.run_address_updates_relational,
    "address_updates_keyed_raw": raw_extract.run_address_updates_keyed_raw,
    "address_updates_from_files": raw_extract.run_address_updates_from_files,
    "decode_extract_records": raw_extract.run_decode_extract_records,
    "raw_record_quarantine": raw_extract.run_raw_record_quarantine,
    "parse_address_master": master.run_parse_address_master,
    "apply_address_updates": apply_updates.run_apply_address_updates,
    "exception_report": exceptions.run_exception_report,
    "anniversary_reset": phones.run_anniversary_reset,
    "phone_date_quarantine": phones.run_phone_date_quarantine,
    "branch_listing": branches.run_branch_listing,
    "flatten_addresses_stream": streaming.run_flatten_addresses_stream,
    "anniversary_reset_stream": streaming.run_anniversary_reset_stream,
    "consolidate_exceptions_stream": streaming.run_consolidate_exceptions_stream,
    "address_updates_stream": streaming.run_address_updates_stream,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run one job and show its result."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="output folder (default: a new folder under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--local", type=int, metavar="CORES", help="run on a local session with CORES threads")
    dated = parser.add_argument_group("dates (YYYY-MM-DD)")
    for name in ("--snap", "--report-date", "--batch", "--run-date"):
        dated.add_argument(name, type=dt.date.fromisoformat)
    args = parser.parse_args(argv)
    if args.run_date and not args.batch:
        args.batch = batch_date(args.run_date)
    given = {k: v for k in ("out", "snap", "report_date", "batch") if (v := getattr(args, k)) is not None}
    if unknown := set(given) - set(inspect.signature(JOBS[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    result = JOBS[args.job](spark, args.root, **given)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
