"""The corpus jobs on the command line: ``python -m starlens.llm JOB DATA_DIR``."""

from starlens.cli import main
from starlens.jobs import get_module_jobs
from starlens.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
