"""Entry point for ``python -m shelfdrift`` and for ``spark-submit``."""

from shelfdrift.cli import main

if __name__ == "__main__":
    main()
