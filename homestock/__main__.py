"""Entry point for `python -m homestock` and spark-submit."""

from homestock.cli import main

raise SystemExit(main())
