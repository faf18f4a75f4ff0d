"""Fixtures for the corpus operator tests: the tokenizer vocabulary and the smallest dataset."""

import os

import pytest

from curbflow.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def small_dir(sample_dir: str) -> str:
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
