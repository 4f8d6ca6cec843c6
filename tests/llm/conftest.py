"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_docs(spark):
    return samples.make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def odd_texts(odd_docs):
    return samples.collect_texts_by_id(odd_docs)


@pytest.fixture(scope="session")
def no_docs(spark):
    return samples.documents(spark, [])


@pytest.fixture(scope="session")
def no_labels(spark):
    return samples.make_labels_df(spark, [])
