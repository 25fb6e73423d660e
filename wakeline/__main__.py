"""CLI entry point for ``python -m wakeline`` and ``spark-submit wakeline/__main__.py``."""

from wakeline.cli import main

if __name__ == "__main__":
    main()
