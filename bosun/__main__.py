"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files bosun.zip -m bosun memberships_report s3://club/landed s3://club/out/memberships

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse

from bosun.jobs import bookings, ingest, lines, orders, payments, publish
from bosun.session import build_session

JOB_MODULES = (orders, lines, payments, bookings, ingest, publish)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bosun", description="Run a bosun job over a folder of landed tables.")
    parser.add_argument("job", help="job name, e.g. memberships_report")
    parser.add_argument("root", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    parser.add_argument("--year", type=int, help="report year, for jobs that take one")
    parser.add_argument("--reports", help="folder of the published reports that a refresh replaces a year of")
    args = parser.parse_args(argv)
    given = {k: v for k in ("year", "reports") if (v := getattr(args, k)) is not None}
    spark = build_session(app_name=f"bosun-{args.job}")
    find_job(args.job)(spark, args.root, **given).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
