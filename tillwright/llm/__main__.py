"""Run a predefined corpus report and write it as a new Parquet table."""

import argparse
from collections.abc import Sequence

from tillwright.llm import queries
from tillwright.session import build_session
from tillwright.sources.scratch import scratch_scope

REPORTS = {
    report.__name__: report
    for report in (
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.toxicity_scores,
        queries.source_mix,
        queries.page_archive,
        queries.license_scan,
        queries.shard_assignment,
        queries.token_counts,
        queries.repeated_spans,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("tillwright.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH")
    arguments = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        REPORTS[arguments.report](spark, arguments.tables).write.parquet(
            arguments.output
        )


if __name__ == "__main__":
    main()
