"""Entry point for ``python -m lanewise`` and for ``spark-submit``."""

from lanewise.cli import main

if __name__ == "__main__":
    main()
