import random

import pytest

from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, make_edge_case_rows())
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    return table(spark, DOCUMENT_SCHEMA, [])
