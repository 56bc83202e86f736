"""Entry point for `python -m basketweave` and for spark-submit."""

from basketweave.cli import main

if __name__ == "__main__":
    main()
