"""CLI entry point for the corpus jobs: ``python -m turnstile.llm JOB DATA_DIR``."""

from turnstile.cli import main
from turnstile.llm.queries import JOBS

main(jobs=JOBS)
