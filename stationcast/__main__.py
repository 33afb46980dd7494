"""Entry point for ``python -m stationcast``."""

from stationcast.cli import main

main()
