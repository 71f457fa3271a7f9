"""Command-line entry point: ``python -m deckspark.llm JOB SOURCE OUTPUT [options]``."""

from deckspark.cli import jobs_in, main
from deckspark.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
