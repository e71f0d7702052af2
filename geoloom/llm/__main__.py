"""Run a corpus job from the command line: `python -m geoloom.llm JOB DATA_DIR [options]`."""

from __future__ import annotations

from collections.abc import Sequence

from geoloom import cli
from geoloom.llm import queries

JOBS = (
    queries.quality_rules,
    queries.exact_dedup,
    queries.minhash_near_dedup,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.language_model_scores,
    queries.source_mixing,
    queries.token_counts,
    queries.best_fit_packing,
    queries.token_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, {job.__name__: job for job in JOBS}, "geoloom.llm")


if __name__ == "__main__":
    main()
