"""Measure how much data a job writes to scratch tables."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

from kithrank.sources import scratch


def measure_scratch_bytes(job: Callable[[], object]) -> int:
    """Return the total bytes ``job`` writes to scratch tables in a local session, including tables later dropped."""
    file_sizes, original_store = [], scratch._store

    def store_spy(*args):
        stored, scratch_dir = original_store(*args)
        file_sizes.extend(
            file.stat().st_size
            for file in Path(urlparse(scratch_dir.path).path).glob("*.parquet")
        )
        return stored, scratch_dir

    with patch.object(scratch, "_store", store_spy):
        job()
    return sum(file_sizes)
