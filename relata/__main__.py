"""Run a batch job from the command line: ``python -m relata <job> <input_dir> <output_dir>``.

Works the same under ``spark-submit``; the session comes from the submitting environment
when one is active, otherwise from :func:`relata.session.build_session`.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from relata.plans import bank, feed, films, hiring, hr, integrity, referential
from relata.session import build_session

JOBS = {
    "employee-details": hr.run_employee_details,
    "validated-load": integrity.load_validated_employees,
    "constraint-report": integrity.run_constraint_report,
    "location-delete": referential.write_location_delete,
    "manager-delete": referential.write_manager_delete,
    "department-rekey": referential.write_department_rekey,
    "department-delete": referential.write_department_delete,
    "employee-rekey": referential.write_employee_rekey,
    "new-hires": hiring.write_new_hires,
    "feed-upsert": feed.run_feed_upsert,
    "versioned-merge": feed.run_versioned_merge,
    "change-batches": feed.run_change_batches,
    "raise-apply": feed.run_raise_apply,
    "settlement": bank.run_settlement,
    "booking-delete": bank.write_booking_delete,
    "film-year-bump": films.run_film_year_bump,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m relata", description="Run one batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("output_dir", help="new folder for the outputs; it must not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    written = JOBS[args.job](spark, args.input_dir, args.output_dir)
    print(json.dumps({"job": args.job, "written": written}))


if __name__ == "__main__":
    main()
