"""Command line: run one job of the mart over a source folder and print or save its rows.

    python -m staymart JOB SOURCE [--out FOLDER] [--master local[8]] [--show N]

JOB is a name from ``staymart.catalog.JOBS``; SOURCE holds one Parquet dataset per raw
table (listings, calendar, review_lines, review_scores, lexicon).
"""

from __future__ import annotations

import argparse

from staymart.catalog import JOBS
from staymart.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="staymart")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.source)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
