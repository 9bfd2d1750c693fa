"""The corpus jobs on the command line: ``python -m kitstock.llm <job> --source <folder> [options]``."""

from kitstock.cli import collect_jobs, main
from kitstock.llm import jobs

if __name__ == "__main__":
    main(offered=collect_jobs(jobs))
