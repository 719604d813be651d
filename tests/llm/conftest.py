"""Override ``table_dirs`` so these tests use corpus tables instead of crawl tables."""

import pytest

from tests.llm.corpus import write_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def table_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_edge_case_corpus(tmp_path_factory.mktemp("awkward-corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }
