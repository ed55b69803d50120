"""CLI entry point for ``python -m slot_planner``."""

from slot_planner.cli import main

if __name__ == "__main__":
    main()
