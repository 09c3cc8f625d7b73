"""Entry point for ``python -m wellatlas`` and ``spark-submit``."""

from wellatlas.cli import main

if __name__ == "__main__":
    main()
