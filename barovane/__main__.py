"""Entry point for ``python -m barovane`` and ``spark-submit``."""

from barovane.cli import main

if __name__ == "__main__":
    main()
