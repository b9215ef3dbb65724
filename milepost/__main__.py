"""Entry point for `python -m milepost`. This file can also be run with `spark-submit`."""

from milepost.cli import main

if __name__ == "__main__":
    main()
