"""Command-line entry point for corpus jobs: ``python -m hireloom.llm``."""

from hireloom.catalog import get_module_jobs
from hireloom.cli import main
from hireloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
