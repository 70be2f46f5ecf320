"""Command-line entry point."""

from tallywatt.cli import main

if __name__ == "__main__":
    main()
