"""Corpus CLI entry point: run ``python -m tardygrade.llm`` or ``spark-submit`` this file."""

from tardygrade.llm.cli import main

raise SystemExit(main())
