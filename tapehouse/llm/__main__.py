"""Run one corpus job on an export, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tapehouse import session
from tapehouse.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tapehouse.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "export", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](session.start(), args.export).write.parquet(args.output)


if __name__ == "__main__":
    main()
