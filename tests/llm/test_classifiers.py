"""Quality and toxicity: held-out accuracy on invented labelled texts, and odd tables."""

import numpy as np
import pytest

from tests.llm.rows import no_documents, odd_documents, sentence
from tillbook.llm import quality, toxicity
from tillbook.llm.toxicity import LexiconAutomaton


def labelled(spark):
    """Made-up prose; every fourth text is symbol noise, every fifth holds made-up insults."""
    docs, labels = [], []
    for i in range(1200):
        text = sentence(i, 60 + i % 50).replace(" b", ". B")
        if i % 4 == 0:
            text = " ".join(w + "***$"[i % 3 :] for w in text.split())
        if i % 5 == 0:
            words = text.split()
            for k in (5, 20, 33):
                words[k + i % 7] = ["zornwicht", "dummbatz", "flegelkopf"][(i + k) % 3]
            text = " ".join(words)
        docs.append((i, text))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    ("fit", "score", "label"),
    [(quality.fit_quality, quality.score_quality, "quality"), (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")],
)
def test_held_out_accuracy_and_odd_rows(spark, fit, score, label):
    docs, labels = labelled(spark)
    model = fit(docs, labels)
    rows = score(docs, model).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.predicted == r[label] for r in rows) >= 0.97 * len(rows)
    odd = score(odd_documents(spark), model).collect()
    assert len(odd) == 10
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in odd)
    assert score(no_documents(spark), model).collect() == []


@pytest.mark.parametrize(("fit", "score"), [(quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_without_labels(spark, fit, score):
    docs, labels = labelled(spark)
    model = fit(docs, labels.limit(0))
    assert len({r.score for r in score(docs.limit(5), model).collect()}) == 1


def test_filter_keeps_all_columns(spark):
    docs, labels = labelled(spark)
    kept = quality.keep_good(docs.selectExpr("*", "'x' AS score"), quality.fit_quality(docs, labels))
    assert kept.columns == ["doc_id", "text", "score"]
    assert 850 <= kept.count() <= 950


def test_automaton_accepts_terms_within_one_edit():
    terms = ["idiot", "clown", "scum", "worthless"]
    automaton = LexiconAutomaton(terms)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for term in terms:
        assert automaton.edits(term) == 0
        near = {term[:i] + term[i + 1 :] for i in range(1, len(term))} | {term[:i] + c + term[i + j :] for i in range(1, len(term)) for j in (0, 1) for c in letters}
        for word in near - set(terms):
            assert automaton.edits(word) == (1 if len(term) >= 5 else None), word
    for word in ("the", "idol", "worth", "iddiiot", "clo", "", "scumm"):
        assert automaton.edits(word) is None


def test_context_tells_mention_from_use():
    model = toxicity.ToxicityModel(["idiot"], None, 0.0)
    automaton = LexiconAutomaton(model.terms)
    said, _ = model.hits('she "never called anyone an idiot" in her life', automaton, {})
    used, _ = model.hits("you are an idiot and everyone knows it", automaton, {})
    assert [m for *_, m in said] == [True]
    assert [m for *_, m in used] == [False]


def test_crowding_counts_every_hit():
    places = np.sort(np.random.default_rng(4).choice(20_000, 900, replace=False))
    close = np.concatenate([places, np.arange(30_000, 30_015)])  # the dense passage comes last
    for some in (places, close, places[:1]):
        assert toxicity.crowding(some) == max(sum(abs(i - j) <= 12 for j in some) for i in some)
    assert toxicity.crowding(places[:0]) == 0
