import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    pages = [
        (50 - i, f"http://example.com/{i}", html)
        for i, html in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        labels=[
            (9020, 1, 0),
            (9020, 1, 0),
            (9021, 1, None),
            (9022, None, 0),
            (None, 1, 0),
        ],
        pages=[*pages, pages[-1], (None, None, "one"), (None, "", "alone")],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))
