"""Run a named job over a folder of logs and write its result as Parquet.

    python -m logflow JOB DATA_DIR OUT_DIR [--master local[8]]
"""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"logflow-{args.job}", master=args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
