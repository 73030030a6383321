"""Run one corpus job from the command line. Spark configuration comes from spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonemill.llm.jobs import JOBS


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply a job to the stored documents and write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m tonemill.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="the folder of tables")
    parser.add_argument("--output", required=True, help="the Parquet table to create")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("tonemill").getOrCreate()
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
