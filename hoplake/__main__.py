"""Entry point for ``python -m hoplake`` and for ``spark-submit``."""

from hoplake.cli import main

if __name__ == "__main__":
    main()
