"""Shared document fixtures for the text operator tests."""

import pytest
from pyspark.sql import functions as F

from sunwake.operators.reshape import create_small_df
from sunwake.sources.storage import read_input
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "Score spans size start length ids key node block entity kind copies weight marks kept row "
    "own text_hash offset number target ___ a.b"
).split()


@pytest.fixture(scope="session")
def documents(spark, sample_dir):
    """Load 1,000 realistic documents."""
    return read_input(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return ``edge_case_rows`` as a DataFrame, adding conflicting columns set to 'extra'."""
    docs_df = create_small_df(spark, edge_case_rows(), DOCUMENT_SCHEMA)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_small_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
