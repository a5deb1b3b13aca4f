"""Entry point for ``python -m courtlens`` and for ``spark-submit``."""

from courtlens.cli import main

if __name__ == "__main__":
    main()
