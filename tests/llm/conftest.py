import os
import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.building import generate_text
from tickflow.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge-case documents: null and duplicate ids, duplicate rows, and null, empty, unusual or very long text."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "Two  WORDS\n"),
        (
            6,
            "Ünï\u00a0ÇODE 漢字 🙂 \x00 it's \u2003 x\u0085 12.5 <|endoftext|>  <|endoftext|>aaaaa",
        ),
        (7, generate_text(rng, 30_000)),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, generate_text(rng, 50)),
        (9, generate_text(rng, 50)),
        (None, generate_text(rng, 50)),
        (None, None),
        (-5, "z" * 5_000),
        (2**62, "la " * 200),
    ]


@pytest.fixture(scope="session")
def corpus_rows(small_tables):
    table = pq.read_table(os.path.join(small_tables, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())
