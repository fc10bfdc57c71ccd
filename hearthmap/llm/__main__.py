"""The command line of the training-data jobs: ``python -m hearthmap.llm JOB DATA_DIR``."""

from hearthmap.cli import main
from hearthmap.jobs import get_module_jobs
from hearthmap.llm import queries
from hearthmap.llm.frames import SMALL_BATCH_CONF

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries), settings=SMALL_BATCH_CONF)
