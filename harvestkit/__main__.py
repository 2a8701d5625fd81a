"""Run one job from the command line and write its result as Parquet.

    python -m harvestkit operators.dublin_core:records_per_repository_job \\
        /data/harvest /data/out/records_per_repository

The job is named as ``module:function`` under the package; the function takes
(spark, folder holding the capture tables) and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from harvestkit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="harvestkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under harvestkit, e.g. operators.files:file_names_job")
    parser.add_argument("folder", help="folder holding the capture tables as <table>.parquet")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "errorifexists"])
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"harvestkit.{module_name}"), function_name)
    spark = build_session(app_name=f"harvestkit {function_name}")
    job(spark, args.folder).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
