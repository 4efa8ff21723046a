"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
