import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from corpus_tables import DOCUMENTS, by_id, documents
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callweave.llm import byte_pair, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["it's naïve ß 漢字 🙂🙂 é", "<|endoftext|> <s> <unk> <0x41>", "  two  spaces \n\n\t x", "x" * 3000,
       "\x00\x1c\x85  ", "1234 ½ ²x", "already ▁ marked", "", " ", "the same text", "the same text", None]


@given(st.lists(st.integers(1, 9), max_size=60), st.lists(st.integers(1, 9), max_size=60),
       st.integers(1, 9))
def test_overlaps_are_those_of_all_pairs(first, second, steps_per_piece):
    ends = [np.cumsum(sizes + [max(1, 600 - sum(sizes))]) for sizes in (first, second)]
    begins = [np.append(0, own[:-1]) for own in ends]
    got = token_alignment.overlaps(*ends, steps_per_piece)
    want = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1]))
            if max(begins[0][i], begins[1][j]) < min(ends[0][i], ends[1][j])]
    closed = sorted(set(ends[0]) & set(ends[1]))
    assert list(zip(got[0], got[1])) == want
    assert got[2].tolist() == [sum(end <= begins[0][i] and end <= begins[1][j] for end in closed)
                               for i, j in want]


@pytest.fixture(scope="module")
def libraries():
    """Ids and bytes of the tokens of a text by either library."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_pair.byte_characters().items()}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def encode(text):
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        return a, b

    return encode


def plain(texts, encode):
    """Groups and links of each text, token by token."""
    found = []
    for text in texts:
        a, b = encode(text) if text else ([], [])
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            found.append((0, 0, [], []))
            continue
        spans = []
        for tokens in (a, b):
            end, own = 0, []
            for i, token in tokens:
                own.append((end, end := end + len(token), i))
            spans.append(own)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[str(i) for s, e, i in own if begin <= s and e <= end] for own in spans]
                  for begin, end in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if max(s, t) < min(e, f)]
        found.append((len(a), len(b), groups, links))
    documents_with = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (i, _), n in documents_with.items():
        most[i] = max(most[i], n)
    for n_a, n_b, groups, links in found:
        text = ";".join("|".join(map(",".join, group)) for group in groups)
        yield (n_a, n_b, len(groups), len(links),
               sum(documents_with[pair] == most[pair[0]] for pair in links),
               sum(documents_with[pair] for pair in links),
               hashlib.sha256(text.encode()).hexdigest() if links else "")


def test_same_as_plain(spark, libraries):
    table = documents(spark, ODD).selectExpr("*", "1 AS pairs", "2 AS row")
    got = by_id(token_alignment.alignment_scores(table, token_alignment.load()))
    for i, want in enumerate(plain(ODD, libraries)):
        assert tuple(got[i])[1:] == want, ODD[i]


def test_same_ids_as_the_library(libraries):
    tokenizers = token_alignment.load()
    for start in range(0, 0x3000, 64):
        for text in (f"a{chr(c)}1{chr(c)} {chr(c)}." for c in range(start, start + 64)):
            ids = tokenizers.encode(text)[0]
            if len(ids):
                assert ids.tolist() == [i for i, _ in libraries(text)[0]]


def test_odd_rows(spark):
    rows = [(None, "a text", None, None, None)] * 2
    table = spark.createDataFrame(rows, DOCUMENTS)
    scores = token_alignment.alignment_scores(table, token_alignment.load()).collect()
    assert [(r.n_links, r.count_sum) for r in scores] == [(2, 4)] * 2
    assert token_alignment.alignment_scores(table.limit(0), token_alignment.load()).count() == 0
