"""CLI entry point. Run it with ``python -m tallyard`` or pass this script to ``spark-submit``."""

from tallyard.cli import main

if __name__ == "__main__":
    main()
