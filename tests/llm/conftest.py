"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()


@pytest.fixture
def corpus_folder(tmp_path):
    """Return a function that writes DataFrames as Parquet tables and returns the corpus directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
