"""CLI entry point: run `python -m shelfcast` or pass this file to `spark-submit`."""

from shelfcast.cli import main

raise SystemExit(main())
