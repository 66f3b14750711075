"""CLI entry point for ``python -m firmweave`` and ``spark-submit``."""

from firmweave.cli import main

if __name__ == "__main__":
    main()
