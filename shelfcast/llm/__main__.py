"""CLI entry point for the corpus jobs: `python -m shelfcast.llm JOB FOLDER`."""

from shelfcast.cli import main
from shelfcast.llm import jobs

raise SystemExit(main(plans=[jobs]))
