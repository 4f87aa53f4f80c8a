"""Run one corpus report and write the result as Parquet."""

import argparse

from tunelake.llm.queries import REPORTS
from tunelake.session import build_session, releasing_stages


def main() -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="python -m tunelake.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--out", required=True, help="new folder to store the result in"
    )
    args = parser.parse_args()
    with releasing_stages():
        reports[args.report](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
