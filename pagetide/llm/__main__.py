"""Entry point for the corpus CLI: ``python -m pagetide.llm``."""

from pagetide.llm.cli import main

main()
