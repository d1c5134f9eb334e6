"""Command line: run one named job over a data folder and save or show its result.

    python -m tillroll --list
    python -m tillroll business_monthly_profits /data/receipts --output /reports/monthly
    spark-submit tillroll/cli.py turnover_summary /data/receipts --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    """Names of the jobs that can be run."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def _settings(job: str, given: list[str]) -> dict[str, object]:
    """Settings of a job as its parameters ask for them: texts, numbers or lists of texts."""
    kinds = {name: str(parameter.annotation)
             for name, parameter in inspect.signature(getattr(jobs, job)).parameters.items()}
    found: dict[str, object] = {}
    for name, _, value in (setting.partition("=") for setting in given):
        kind = kinds.get(name, "str")
        found[name] = value.split(",") if kind.startswith(("list", "tuple")) else \
            float(value) if kind == "float" else value
    return found


def main(argv: list[str] | None = None) -> int:
    """Run the job named on the command line."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="name of the job to run")
    parser.add_argument("data_dir", nargs="?",
                        help="folder holding receipt_docs.parquet, receipt_files.parquet "
                             "and leaver_counts.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="setting of the job, such as table=receipts; lists are given as a,b")
    parser.add_argument("--output", help="save the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"give a job ({', '.join(job_names()[:3])}, ...; see --list) "
                     "and a data folder")
    spark = build_session(args.master, f"tillroll-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir, **_settings(args.job, args.settings))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
