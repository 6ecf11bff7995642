import pandas as pd
import pytest

from tests.llm.corpora import (
    make_edge_case_benchmark,
    make_edge_case_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"),
        documents=make_edge_case_documents(),
        benchmark=make_edge_case_benchmark(),
        labels=[
            (1, 1, 0),
            (1, 0, 0),
            (3, 1, None),
            (5, 1, 0),
            (8, 0, 0),
            (100, None, 0),
            (None, 1, 1),
            (999, 0, 1),
        ],
        embeddings=[(0, [1, 0]), (0, [1, 0]), (1, [0, 1]), (100, None), (None, [1, 1])],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_documents(data_dir) -> pd.DataFrame:
    """Return the sample documents left-joined to their labels and indexed by ``doc_id``."""
    documents, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left").set_index("doc_id").sort_index()
