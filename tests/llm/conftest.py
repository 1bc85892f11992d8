"""Fixtures that build DataFrames and corpus directories from lists of documents."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import DOCUMENTS, Document, with_conflicting_columns
from tests.rows import DataFrameFactory
from tidemark.llm.inputs import CORPUS_TABLES
from tidemark.llm.tokens import Vocabulary
from tidemark.sources.inputs import table_path


@pytest.fixture(scope="session")
def corpus(frames: DataFrameFactory) -> Callable[[Iterable[Document]], DataFrame]:
    """Factory for three-partition document DataFrames with extra columns to test name collisions."""
    return lambda rows: with_conflicting_columns(
        frames.of(DOCUMENTS, rows)
    ).repartition(3)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture
def corpus_dir(
    frames: DataFrameFactory, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Factory that writes a corpus directory from per-table rows; omitted tables are empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        folder = str(tmp_path_factory.mktemp("corpus"))
        for name, schema in CORPUS_TABLES.items():
            frames.deliver(table_path(folder, name), schema, tables.get(name, []))
        return folder

    return write_corpus
