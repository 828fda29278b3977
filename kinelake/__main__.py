"""Entry point for ``python -m kinelake`` and ``spark-submit``."""

from kinelake.cli import main

if __name__ == "__main__":
    main()
