"""CLI entry point: run ``python -m tardygrade``, or pass this file to ``spark-submit``."""

from tardygrade.cli import main

raise SystemExit(main())
