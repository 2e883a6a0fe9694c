"""Command line: run one job over a folder of raw tables.

    python -m martflow JOB FOLDER [--out PATH] [--param NAME=VALUE ...]

JOB is a function name of ``martflow.plans`` (for example ``dau_by_hour``,
``order_wide_backfill``, ``dau_daily_stream``). Without ``--out`` the first
rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect


def _jobs() -> dict:
    from martflow.plans import activity, backfill, commerce, sensors, streams, text

    jobs = {}
    for module in (activity, commerce, sensors, text, streams, backfill):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]):
                jobs.setdefault(name, fn)
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="martflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the raw tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, for example day=2026-03-04")
    args = parser.parse_args(argv)

    from martflow.session import build_session

    spark = build_session()
    fn = jobs[args.job]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        default = inspect.signature(fn).parameters[key].default
        params[key] = type(default)(value) if isinstance(default, (int, float)) else value
    df = fn(spark, args.folder, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
