"""Entry point for ``python -m newsloom``."""

from newsloom.cli import main

main()
