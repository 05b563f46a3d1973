"""Run one operator over a folder of the standard corpus tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from specimill.llm import queries
from specimill.scratch import scratch_scope
from specimill.session import session_builder

JOBS = {
    name.replace("_", "-"): function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. The output folder must not already exist."""
    parser = argparse.ArgumentParser(prog="specimill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source-folder", required=True)
    parser.add_argument("--output-folder", required=True)
    args = parser.parse_args(argv)
    spark = session_builder(f"specimill {args.job}").getOrCreate()
    with scratch_scope(spark):
        JOBS[args.job](spark, args.source_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
