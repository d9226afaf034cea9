"""``python -m ebbcast.llm JOB DATA_DIR`` runs a corpus job."""

from ebbcast.cli import collect_jobs, main
from ebbcast.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
