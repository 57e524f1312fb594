"""CLI entry point. Run `python -m forecourt` or pass this file to `spark-submit`."""

from forecourt.cli import main

if __name__ == "__main__":
    main()
