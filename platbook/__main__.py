"""Entry point for ``python -m platbook``."""

from platbook.cli import main

main()
