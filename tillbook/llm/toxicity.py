"""Toxicity by Levenshtein automata intersected with a lexicon trie.

The lexicon comes from labelled texts: words which toxic texts use and others hardly do. Each term's automaton accepts the term and its misspellings;
intersected with the trie of all terms, the automata run as one. A word passes through it letter
by letter, and most words fall out after two or three.

A hit counts by its surroundings. Between quotation marks, or near a word that reports speech
or speaks about words, it is a mention; elsewhere it is use. Counts of both kinds, exact and
misspelled, and how closely hits of use crowd together become a calibrated score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables
from tillbook.llm.labelled import Logistic, fold, sample

FOLDS, HELD_OUT = 4, 2
SAMPLE_DOCS = {0: 6000, 1: 2500}
TOXIC_SCORE = 0.3
CONTEXT_WORDS = 6
SHORTEST_MISSPELT = 5
REMEMBERED_WORDS = 300_000

# Words near which a term is more likely quoted or discussed than used.
REPORTING = frozenset(
    "said says wrote writes called quoted quote quotes quoting word words term terms slur insult insults meaning "
    "means defined definition spelled translated reported alleged".split()
)
_TOKEN = re.compile(r"[^\W_]+|[\"“”„«»]")
_QUOTES = frozenset("\"“”„«»")


class LexiconAutomaton:
    """Accepts lexicon terms and their misspellings by one edit.

    States are sets of (trie node, edits so far). They are worked out when a word first
    reaches them and then kept, so each further letter costs one table lookup.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for term in terms:
            self.ends[self._node(term)] = 1 if len(term) >= SHORTEST_MISSPELT else 0
        self.states: dict[frozenset, int] = {}
        self.content: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.verdicts: list[int | None] = []
        self.start = self._state({(0, 0)})

    def _node(self, word: str) -> int:
        node = 0
        for letter in word:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _state(self, places: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing from the word.
        places |= {(child, 1) for node, edits in places if edits == 0 for child in self.children[node].values()}
        key = frozenset(p for p in places if p[1] == 0 or (p[0], 0) not in places)
        if key not in self.states:
            self.states[key] = len(self.content)
            self.content.append(key)
            self.steps.append({})
            found = [edits for node, edits in key if self.ends.get(node, -1) >= edits]
            self.verdicts.append(min(found, default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.content[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if edits == 0 and node:  # a wrong or an extra letter, though not the first
                places.add((node, 1))
                places |= {(child, 1) for child in self.children[node].values()}
        return self._state(places) if places else -1

    def edits(self, word: str) -> int | None:
        """0 for a term, 1 for a misspelling, None for any other word."""
        state = self.start
        for letter in word:
            step = self.steps[state].get(letter)
            if step is None:
                step = self.steps[state][letter] = self._step(state, letter)
            if step < 0:
                return None
            state = step
        return self.verdicts[state]


def learn_lexicon(toxic: list[str], clean: list[str]) -> list[str]:
    """Words that toxic texts use at least twenty times as often as others.

    A term is in 1 % of the toxic texts, and in three at least, each time after another word: what
    only copies of one text repeat is no term.
    """

    def uses(texts: list[str]) -> dict[str, set[str]]:
        """Per word, the different words before its first use in each text."""
        words = defaultdict(set)
        for text in texts:
            before: dict[str, str] = {}
            tokens = _TOKEN.findall(text.lower())
            for previous, word in zip(["", *tokens], tokens):
                before.setdefault(word, previous)
            for word, previous in before.items():
                words[word].add(previous)
        return words

    in_clean = uses(clean)
    terms = []
    for word, before in uses(toxic).items():
        often = len(before) >= max(3, len(toxic) / 100)
        if often and len(word) >= 3 and len(before) * len(clean) >= 20 * (len(in_clean.get(word, ())) + 0.5) * len(toxic):
            terms.append(word)
    return sorted(terms)


def crowding(places: np.ndarray) -> int:
    """The most places within two context windows of one of them; ``places`` are in order."""
    if not len(places):
        return 0
    near = 2 * CONTEXT_WORDS
    return int((np.searchsorted(places, places + near, "right") - np.searchsorted(places, places - near)).max())


@dataclass
class ToxicityModel:
    """The lexicon and the calibration."""

    terms: list[str]
    calibration: Logistic | None
    base_rate: float

    def hits(self, text: str, automaton: LexiconAutomaton, known: dict[str, int | None]) -> tuple[list[tuple[int, int, bool]], int]:
        """(word position, edits, whether it is a mention) of each hit, and the number of words."""
        tokens = _TOKEN.findall(text.lower())
        found = []
        for i, token in enumerate(tokens):
            if token not in known:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[token] = automaton.edits(token)
            if known[token] is not None:
                around = tokens[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
                here = min(i, CONTEXT_WORDS)
                quoted = not _QUOTES.isdisjoint(around[:here]) and not _QUOTES.isdisjoint(around[here + 1 :])
                found.append((i, known[token], quoted or not REPORTING.isdisjoint(around)))
        return found, len(tokens)

    def features(self, texts: Iterable[str]) -> np.ndarray:
        automaton = LexiconAutomaton(self.terms)
        known: dict[str, int | None] = {}
        return np.array([self._row(text, automaton, known) for text in texts])

    def _row(self, text: str, automaton: LexiconAutomaton, known: dict) -> list[float]:
        found, words = self.hits(text, automaton, known)
        used = [(i, edits) for i, edits, mention in found if not mention]
        exact = sum(edits == 0 for _, edits in used)
        crowd = crowding(np.array([i for i, _ in used], np.int64))
        return [
            float(exact > 0), np.log1p(exact), np.log1p(len(used) - exact), np.log1p(len(found) - len(used)),
            np.log1p(crowd), min(1.0, 20 * len(used) / max(words, 1)),
        ]

    def scorer(self):
        """A function that scores one text; it keeps the automaton and the words it has met."""
        automaton = LexiconAutomaton(self.terms)
        known: dict[str, int | None] = {}

        def score(texts: list[str]) -> np.ndarray:
            if self.calibration is None:
                return np.full(len(texts), self.base_rate)
            return self.calibration.score(np.array([self._row(t, automaton, known) for t in texts]))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled texts outside the held-out fold.

    Three fifths of the texts give the lexicon, the others the calibration. With fewer than four texts of
    either label, every text gets the share of toxic ones among the labelled.
    """
    texts = sample(docs, labels, "toxic", SAMPLE_DOCS, FOLDS, HELD_OUT)
    known = len(texts[0]) + len(texts[1])
    rate = len(texts[1]) / known if known else 0.0
    if min(len(texts[0]), len(texts[1])) < 4:
        return ToxicityModel([], None, rate)
    cut = {value: len(own) * 3 // 5 for value, own in texts.items()}
    model = ToxicityModel(learn_lexicon(texts[1][: cut[1]], texts[0][: cut[0]]), None, rate)
    rest = texts[0][cut[0] :] + texts[1][cut[1] :]
    marks = np.repeat([0, 1], [len(texts[0]) - cut[0], len(texts[1]) - cut[1]])
    model.calibration = Logistic.fit(model.features(rest), marks, ridge=1.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.3 or more) of every text.

    The score is the probability that a text is toxic. Null and empty texts score as texts without hits.
    Every row gives one row, repeated and null ids included; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in tables.slices(batches):
            scores = pa.array(score(tables.texts_of(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), scores], names=["doc_id", "held_out", "score"])

    held_out = F.coalesce(fold(id_col, FOLDS) == HELD_OUT, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from their labels."""
    docs = tables.read(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, tables.read(spark, data_dir, "labels")))
