"""Run one job from the command line.

    python -m tarmac JOB TABLES_DIR [--checkpoint-dir DIR] [--out PATH] [--show N]

JOB is the name of a job function in ``tarmac.plans.*`` or ``tarmac.streaming.jobs``. The
result is shown (``--show``) or written as parquet (``--out``, which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["tarmac.streaming.jobs", "tarmac.streaming.folder", "tarmac.plans.quarantine", "tarmac.plans.versions",
           "tarmac.plans.records", "tarmac.plans.ingest",
           "tarmac.plans.history", "tarmac.plans.lookup", "tarmac.plans.topic",
           "tarmac.plans.timings", "tarmac.plans.sketches", "tarmac.plans.files",
           "tarmac.plans.bootstrap"]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("tables_dir")
    ap.add_argument("--checkpoint-dir", help="shared folder for state, when the session has none")
    ap.add_argument("--out", help="write the result here as parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = ap.parse_args(argv)

    from pyspark.sql import SparkSession
    # A batch runner needs no web UI; stage times are in the event log when one is configured.
    spark = (SparkSession.builder.appName(f"tarmac {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    sc = spark.sparkContext
    if args.checkpoint_dir and not (sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(args.checkpoint_dir)
    df = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
