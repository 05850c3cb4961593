"""Run a named job over a tables folder and write its result.

    python -m floodsense detect_windowed /data/tables /data/out/detect_windowed
    python -m floodsense --list

The result is written as Parquet (or CSV with ``--format csv``), replacing
what is at the output path. Jobs that keep their own outputs (suspect
folders, checkpoints) put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from floodsense.plans import batch_jobs, configured_runs, detection_job, stream_jobs


def available_jobs() -> dict:
    jobs = {}
    for module in (batch_jobs, detection_job, stream_jobs, configured_runs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="floodsense", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a known job name, the tables folder and an output path")
    from floodsense.session import build_session

    spark = build_session(f"floodsense-{args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
