"""CLI for the corpus jobs: `python -m tabkit.llm JOB --input FOLDER --output FOLDER`."""

from tabkit.cli import main
from tabkit.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
