import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.frames import create_df
from tests.llm.samples import DOCUMENTS_SCHEMA
from trialmill.llm.vocabulary import Pieces, read_pieces

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address best block component content_hash distance fingerprint found group host ids kept "
    "label n n_tokens n_words part path paths probability query_id rank row sampled score "
    "segments topic valid vector word words _key _salt"
).split()


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def pieces(tokenizer_dir) -> Pieces:
    return read_pieces(tokenizer_dir)


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory for input DataFrames, with extra columns to expose name collisions."""

    def build(rows: list[tuple], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
        return create_df(spark, rows, schema).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
        )

    return build
