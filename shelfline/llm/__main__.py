"""Entry point for ``python -m shelfline.llm`` and ``spark-submit``."""

from shelfline.llm.cli import main

main()
