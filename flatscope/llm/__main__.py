"""CLI for corpus jobs. See ``python -m flatscope.llm --help``; the same arguments work with ``spark-submit``."""

import argparse
import inspect
import os
from collections.abc import Sequence

from flatscope.llm import queries
from flatscope.session import local_session, session_builder

JOBS = {
    "extract": queries.page_texts,
    "language": queries.language_predictions,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.simhash_groups,
    "leaks": queries.benchmark_contamination,
    "neighbours": queries.nearest_embeddings,
    "chat": queries.formatted_conversations,
    "pack": queries.packed_pieces,
    "shard": queries.shard_assignments,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over the input tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="flatscope.llm",
        description="Prepare text for language-model training.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    parser.add_argument(
        "--input-dir", required=True, help="folder of the corpus tables"
    )
    parser.add_argument("--output-dir", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = (
        local_session(os.cpu_count()) if args.local else session_builder().getOrCreate()
    )
    JOBS[args.job](spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
