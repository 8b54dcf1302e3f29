"""Entry point for `python -m playframe` and spark-submit."""

from playframe.cli import main

if __name__ == "__main__":
    main()
