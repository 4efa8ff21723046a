"""CLI entry point for `python -m tallyframe` and `spark-submit`."""

from tallyframe.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
