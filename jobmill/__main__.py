"""Entry point for ``python -m jobmill`` and ``spark-submit``."""

from jobmill.cli import main

if __name__ == "__main__":
    main()
