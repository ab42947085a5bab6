from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

from tillstar.llm import settings


@pytest.fixture(scope="session")
def model():
    return settings.get_piece_model()


@pytest.fixture(scope="session")
def model_path(model):
    return Path(os.environ["TOKENIZER_DIR"], settings.MODEL_FILE)


@pytest.fixture(scope="session")
def library(model_path):
    """Return the reference SentencePiece tokenizer that token ids are checked against."""
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="session")
def sample_texts(tiny_folder):
    rows = pq.read_table(f"{tiny_folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
