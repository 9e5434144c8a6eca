"""Fixtures for edge-case and empty corpus directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundmix.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory, small_sample_dir):
    """Extend the small sample with edge-case rows whose non-ID columns may be null, empty or very long."""
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [text and text[:20_000] for text in EDGE_CASE_TEXTS] * 2
    edge_case_rows = {
        "documents": [
            {"doc_id": 1000 + i, "text": text} for i, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": 1000 + i, "url": text, "html": text}
            for i, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": 1000},
            {"doc_id": 1001, "toxic": 0},
            {"doc_id": 5000, "toxic": 1},
            {"toxic": 1},
        ],
        "benchmark": [
            {"item_id": 100},
            {"item_id": 101, "text": "..."},
            {"item_id": 9, "text": "12, 34"},
        ],
    }
    edge_case_rows["benchmark"].append({"text": "X"})
    for table, rows in edge_case_rows.items():
        sample = pq.read_table(Path(small_sample_dir, f"{table}.parquet"))
        pq.write_table(
            pa.Table.from_pylist(sample.to_pylist() + rows, sample.schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, small_sample_dir):
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in SCHEMAS:
        pq.write_table(
            pq.read_table(Path(small_sample_dir, f"{table}.parquet"))[:0],
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
