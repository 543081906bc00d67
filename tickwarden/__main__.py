"""Run as `python -m tickwarden`, or pass this file to `spark-submit`."""

from tickwarden.cli import main

if __name__ == "__main__":
    main()
