"""CLI entry point: ``python -m firmscope`` or ``spark-submit firmscope/__main__.py``."""

from firmscope.cli import main

if __name__ == "__main__":
    main()
