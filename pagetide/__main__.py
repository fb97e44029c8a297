"""CLI entry point: ``python -m pagetide`` or ``spark-submit pagetide/__main__.py``."""

from pagetide.cli import main

main()
