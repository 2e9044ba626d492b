import hashlib
import os

import pytest
from corpus_tables import DOCUMENTS, by_id, documents
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callweave.llm import byte_pair


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


PAIRS = byte_pair.load()
ODD = ["", " ", "\n\n  x", "a b", "it's we'll I'D", "<|endoftext|>", "a<|endoftext|> b<|endo",
       "naïve ß 漢字 🙂🙂 é", "aaaaaaaaaaaaaaaa" * 50, "\x00\x1c\x85  \t", "x" * 5000,
       "1234 ½ ²x", " <|endoftext|><|endoftext|>"]


@pytest.mark.parametrize("text", ODD)
def test_same_ids_as_the_library(library, text):
    ids = PAIRS.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert PAIRS.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_comes_back(text):
    assert PAIRS.decode(PAIRS.encode(text)) == text


def test_every_character_is_split_like_the_library(library):
    different = []
    # All planes with assigned characters but for the ideographs beyond the first.
    for start in [*range(0, 0x20000, 256), 0xE0000, 0xE0100]:
        marks = [chr(c) for c in range(start, start + 256) if not 0xD800 <= c < 0xE000]
        texts = [f"a{c}1{c} {c}." for c in marks]
        for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            if PAIRS.encode(text).tolist() != want.ids:
                different.append(text)
    assert different == []


def test_digests_of_documents(spark, library):
    table = documents(spark, [*ODD, None])
    got = by_id(byte_pair.token_digests(table, PAIRS))
    for i, text in enumerate([*ODD, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[i]) == (i, len(ids), sha(",".join(map(str, ids))), sha(text))
    rows = [(None, "a", None, None, None)] * 2
    assert byte_pair.token_digests(spark.createDataFrame(rows, DOCUMENTS), PAIRS).count() == 2
    assert byte_pair.token_digests(table.limit(0), PAIRS).count() == 0
