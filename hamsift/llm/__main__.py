"""Run a corpus job: ``python -m hamsift.llm JOB DATA_DIR [--output DIR]``."""

from __future__ import annotations

from hamsift.__main__ import main
from hamsift.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
