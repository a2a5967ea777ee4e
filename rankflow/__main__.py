"""CLI entry point for ``python -m rankflow``."""

from rankflow.cli import main

if __name__ == "__main__":
    main()
