"""Entry point for `python -m rooftree`."""

from rooftree.cli import main

main()
