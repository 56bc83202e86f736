"""`python -m basketweave.llm JOB DATA_DIR` runs one corpus job and shows or writes its result."""

import inspect

from basketweave.cli import main
from basketweave.llm import jobs
from basketweave.plans.registry import discover_jobs

if __name__ == "__main__":
    public = discover_jobs([jobs]).items()
    main(
        jobs={
            name: job
            for name, job in public
            if "docs" not in inspect.signature(job).parameters
        }
    )
