"""Runs one corpus query: ``python -m landgauge.llm near_duplicate_documents CORPUS_DIR --output-dir OUT``."""

import sys

from landgauge.cli import main
from landgauge.jobs import get_module_jobs
from landgauge.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(queries), program="landgauge.llm"))
