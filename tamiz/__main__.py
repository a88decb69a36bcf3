"""Entry point for `python -m tamiz` and spark-submit."""

from tamiz.cli import main

if __name__ == "__main__":
    main()
