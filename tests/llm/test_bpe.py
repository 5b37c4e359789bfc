import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from tests.llm.rows import no_documents, odd_documents
from tillbook.llm.bpe import TOKENIZER_FILE, Merges, Tokenizer, merge_words, read_definition, round_trip

ODD_TEXTS = [
    "", " ", "a<|endoftext|>b <|startoftext|>", "<|endoftext|", "ΑΣ ΣΑΣ Σ", "İstanbul ǅ ß", "x\x1cy\x1d z\x85q\xa0w", "é ̈ ä",
    "don't it's WE'LL 's", "日本語 😀😀 ① ½ 12345", "a" * 3000, "\x00\x01﻿", "...!!!---",
]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_same_ids_and_text_as_the_library(library):
    own, draw = Tokenizer(read_definition()), random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choice("aAbBeEsStT '\n.!<|>éÉßΣσ½1日😀́\x1f ") for _ in range(30)) for _ in range(1000)]
    for text, packed in zip(texts, own.encode(texts)):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert own.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_segment_tree_takes_the_leftmost_lowest_rank():
    merges = Merges([(1, 2, 4), (2, 1, 5), (4, 4, 6), (1, 1, 7)])
    draw = np.random.default_rng(4)
    for _ in range(200):
        word = draw.integers(1, 4, 9).tolist()
        slow = list(word)
        table = {(1, 2): (0, 4), (2, 1): (1, 5), (4, 4): (2, 6), (1, 1): (3, 7)}
        while found := [(table[p][0], i, table[p][1]) for i, p in enumerate(zip(slow, slow[1:])) if p in table]:
            _, i, new = min(found)
            slow[i : i + 2] = [new]
        got = merge_words(np.array([word]), merges)[0]
        assert got[got >= 0].tolist() == slow


def test_odd_rows(spark, library):
    docs = odd_documents(spark)
    got = sorted(map(tuple, round_trip(docs, read_definition()).collect()), key=repr)
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want, key=repr)
    assert round_trip(no_documents(spark), read_definition()).collect() == []
