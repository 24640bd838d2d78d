"""Run one of the corpus reports from the command line, locally or through `spark-submit`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quickhook.llm import queries
from quickhook.session import build_session

REPORTS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.periodic_runs,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.adaptive_code_lengths,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.mixing_rates,
    queries.token_digests,
    queries.shard_places,
    queries.archived_pages,
    queries.manifest_proofs,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and show or save the result."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="quickhook.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet, labels.parquet, pages.parquet",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new folder instead of showing it",
    )
    args = parser.parse_args(argv)
    result = reports[args.report](build_session(args.local), args.corpus)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
