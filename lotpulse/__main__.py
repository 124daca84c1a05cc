"""Entry point for `python -m lotpulse` and `spark-submit`."""

from lotpulse.cli import main

if __name__ == "__main__":
    main()
