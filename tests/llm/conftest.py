import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(small_tables) -> pa.Table:
    return pq.read_table(f"{small_tables}/documents.parquet")


@pytest.fixture(scope="session")
def sample_labels(small_tables) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    }
