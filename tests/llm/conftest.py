import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Sample documents as ``(doc_id, text)`` pairs."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.fixture(scope="session")
def sample_items(sample_dir):
    """Sample benchmark items as ``(item_id, text)`` pairs."""
    rows = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    return [(row["item_id"], row["text"]) for row in rows]
