"""Entry point for ``python -m isotherm`` and for ``spark-submit``."""

from isotherm.cli import main

if __name__ == "__main__":
    main()
