"""Entry point for `python -m changewright` and `spark-submit`."""

from changewright.cli import main

if __name__ == "__main__":
    main()
