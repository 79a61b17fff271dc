"""CLI for running a corpus operator on a directory of tables and writing its report."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tapehouse.llm import queries
from tapehouse.runtime import build_session

REPORTS = (
    queries.page_texts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.repeated_lines,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.document_tokens,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tapehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        report_parser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        report_parser.add_argument(
            "data_dir", help="folder that holds the corpus's tables"
        )
        report_parser.add_argument(
            "target", help="new folder for the report, as Parquet"
        )
        report_parser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
