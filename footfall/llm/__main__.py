"""`python -m footfall.llm NAME --data FOLDER --output FOLDER` runs one corpus report."""

import argparse
import inspect
from collections.abc import Sequence

from footfall.llm import reports
from footfall.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and write the full result as Parquet."""
    reports_by_name = {
        name: report
        for name, report in inspect.getmembers(reports, inspect.isfunction)
        if report.__module__ == reports.__name__
        and "data_dir" in inspect.signature(report).parameters
    }
    parser = argparse.ArgumentParser(
        prog="footfall.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "name", choices=reports_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of <name>.parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    reports_by_name[args.name](
        build_session(f"footfall {args.name}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
