"""Command-line interface: ``python -m trialmill.llm --help``."""

from trialmill.catalog import get_module_jobs
from trialmill.cli import main
from trialmill.llm import jobs

if __name__ == "__main__":
    main(jobs=list(get_module_jobs(jobs).values()))
