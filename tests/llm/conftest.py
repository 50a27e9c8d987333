"""Fixtures that load the public reference tokenizer and validate the tasks serialized for executors."""

import os
import re
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from tillhouse.llm.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(autouse=True)
def tasks_need_no_copy_of_the_library(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that tasks reference no library code outside ``tillhouse.llm``, the only subpackage shipped with them."""
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_validate(
        serializer: CloudPickleSerializer, task: object
    ) -> bytes:
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"tillhouse\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_validate)
