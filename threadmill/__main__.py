"""Run one job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from threadmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="threadmill", description=__doc__)
    parser.add_argument(
        "job",
        help="a function in threadmill.plans, such as retrieval.rag_answer, or module:name",
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--folder",
        help="where the job keeps what it saves; give the same one again to resume",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    args = parser.parse_args(argv)
    try:
        job = pkgutil.resolve_name(
            args.job if ":" in args.job else f"threadmill.plans.{args.job}"
        )
        parameters = inspect.signature(job).parameters
    except (AttributeError, ImportError, TypeError, ValueError):
        parser.error(f"there is no job {args.job}")
    if args.folder and "folder" not in parameters:
        parser.error(f"{args.job} takes no --folder")
    logging.basicConfig()
    logging.getLogger("threadmill").setLevel(logging.INFO)
    result_df = job(
        build_session(),
        args.data_dir,
        **({"folder": args.folder} if args.folder else {}),
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
