"""Entry point for ``python -m hireloom`` and ``spark-submit``."""

from hireloom.cli import main

if __name__ == "__main__":
    main()
