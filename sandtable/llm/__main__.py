"""Command-line entry point for the corpus jobs."""

import sys

from sandtable import cli
from sandtable.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(jobs=cli.discover_jobs(jobs)))
