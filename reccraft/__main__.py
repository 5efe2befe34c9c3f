"""Run one named job from the command line and write its result as Parquet.

    spark-submit --py-files reccraft.zip -m reccraft JOB DATA_DIR OUTPUT
    python -m reccraft recommend_for_users s3://bucket/db s3://bucket/out/lists

``--list`` prints the job names. The session comes from ``spark-submit`` (or
a local one when run with plain ``python``); ``spark.checkpoint.dir`` should
name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from reccraft.plans import file_jobs, list_jobs, log_jobs, model_jobs, privacy_jobs, quality_jobs, standin_jobs
from reccraft.session import build_session
from reccraft.streaming import jobs as stream_jobs

MODULES = (log_jobs, file_jobs, model_jobs, quality_jobs, list_jobs, privacy_jobs, standin_jobs, stream_jobs)


def named_jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reccraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a job from --list, a data folder and an output path")
    spark = build_session(app_name=f"reccraft-{args.job}")
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
