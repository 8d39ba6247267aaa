"""Entry point for ``python -m roomsift`` and ``spark-submit``."""

from roomsift.cli import main

if __name__ == "__main__":
    main()
