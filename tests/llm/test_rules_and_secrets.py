import hashlib
import re
from collections import Counter

import numpy as np

from tests.llm.rows import no_documents, odd_documents, sentence
from tillbook.llm.quality_rules import judge, posteriors
from tillbook.llm.secrets import find_secrets, random_span, scan_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """The counts behind the rules, word by word."""
    words = WORD.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rules_count_and_judge(spark):
    rows = [(100 + i, sentence(i, 90).replace(" b", ". b")) for i in range(200)]
    rows += [(1000 + i, " ".join(w + "###" for w in sentence(i, 90).split())) for i in range(30)]
    rows += [(2000, "same line here\n" * 40), (2001, "a b c a b c | x\n\n \na b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents(spark).select("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in judge(docs).collect():
        own = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0])
        if r.doc_id is not None and 100 <= r.doc_id < 1100:
            assert r.kept == (r.doc_id < 1000)
    assert judge(no_documents(spark)).collect() == []


def test_estimation_finds_rule_accuracies():
    draw = np.random.default_rng(1)
    good = draw.random(20000) < 0.8
    right = np.where(good[:, None], draw.random((20000, 6)) < 0.95, draw.random((20000, 6)) < 0.6)
    votes = np.where(right == good[:, None], 1, 2) @ 3 ** np.arange(5, -1, -1)
    seen, which, times = np.unique(votes, return_inverse=True, return_counts=True)
    chance = posteriors(seen, times.astype(float), rules=6)
    assert ((chance[which] >= 0.5) == good).mean() > 0.95


# Made-up credentials for the test.
TEXTS = [
    'password = "hunter2hunter2" and secret=short, then API_KEY: abcd1234efgh',
    "secret=token:abcdefghij",
    "AKIAABCDEFGHIJKL AKIASHORT " + "0123456789abcdef" * 3,
    "😀 toKen='Zx81-Zx81' paſſwd=abcdefghi",
    "key Zq8Xv2Lm9Tr4Wy7Bn3Kp6Hd1 id 123e4567-e89b-12d3-a456-426614174000 path/to/some/long/folder/2024",
]


def known_forms(text):
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secrets(spark):
    for text in TEXTS:
        assert [s for s in find_secrets(text) if s[1] < 3] == known_forms(text)
    assert [text[a:b] for text in TEXTS for a, kind, b in find_secrets(text) if kind == 3] == ["Zq8Xv2Lm9Tr4Wy7Bn3Kp6Hd1"]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").unionByName(odd_documents(spark).select("doc_id", "text"))
    for r in scan_secrets(docs).where("doc_id < 5 and n_assign + n_access + n_hex > 0").collect():
        spans = ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in known_forms(TEXTS[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert scan_secrets(docs).count() == len(TEXTS) + 10
    assert scan_secrets(no_documents(spark)).collect() == []


def test_plain_strings_are_not_random():
    for text in ("aaaaaaaaaaaaaaaaaaaaaaaaa1", "internationalisation2024", "0000000000000000000000001a", "2024-01-02-03-04-05-06"):
        assert random_span(text) is None


def test_placeholders_excuse_only_their_own_part():
    key = "9fK2Zq8Xv2Lm9Tr4Wy7Bn3Kp6Hd1"  # made up for the test
    for text in (f"/example/{key}", f"example_key={key}", f"{key}/id-12345678", f"/a/xxxx/{key}/placeholder"):
        assert any(key in text[a:b] for a, kind, b in find_secrets(text) if kind == 3), text
    assert find_secrets(f"example{key} /some/example/folder/2024 Zq8Xexample2Lm9Tr4Wy7Bn3") == []


def test_random_strings_keep_clear_of_known_forms():
    # Keys made up for the test, each alone and right behind a known form that covers part of it.
    draw = np.random.default_rng(6)
    letters = np.array(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"))
    keys = ["".join(draw.choice(letters, 30)) for _ in range(400)]
    text = " ".join(f"token={key}" if i % 2 else f"{'0123456789abcdef' * 2} {key}" for i, key in enumerate(keys))
    found = find_secrets(text)
    known = [s for s in found if s[1] < 3]
    random = [s for s in found if s[1] == 3]
    assert known == known_forms(text) and len(random) > 150
    assert all(b <= start or end <= a for start, _, end in random for a, _, b in known)
