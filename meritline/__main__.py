"""Entry point for ``python -m meritline`` and ``spark-submit``."""

from meritline.cli import main

if __name__ == "__main__":
    main()
