"""Entry point for `python -m embergrid` and `spark-submit`."""

from embergrid.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
