"""CLI entry point; also the script to pass to spark-submit."""

from hearthmap.cli import main

if __name__ == "__main__":
    main()
