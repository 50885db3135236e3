"""Entry point for running a job with ``python -m hireloom`` or ``spark-submit``."""

from hireloom.cli import main

if __name__ == "__main__":
    main()
