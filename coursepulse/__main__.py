"""Run one job from the command line.

    python -m coursepulse JOB DATA_DIR [--out FOLDER] [--show N]

JOB is the name of a job in ``coursepulse.plans`` (for example
``daily_course_clicks`` or ``course_report``).  With ``--out`` the result is
written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse

from coursepulse.plans import clicks, counters, reports, streams, tables, words
from coursepulse.session import build_session

JOB_MODULES = (clicks, counters, reports, tables, words, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m coursepulse", description="Run one job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"coursepulse-{args.job}")
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
