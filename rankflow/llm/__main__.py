"""CLI entry point for corpus jobs: ``python -m rankflow.llm JOB --source FOLDER [options]``."""

from rankflow.cli import main
from rankflow.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
