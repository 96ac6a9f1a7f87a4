"""Toxicity scores from a weighted finite-state grammar of clauses.

Words become symbols: insult, threat, target, negation, reported speech or
other.  Small transducers rewrite the symbols (a negated insult, a reported
one, one aimed at somebody) and are composed into one machine that reads each
clause once.  What it puts out is counted over the document and weighted by a
logistic model.

Insults are learned: word beginnings that mark toxic documents of a bounded,
labelled sample.  The other word lists are short and fixed.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.sources.tables import read_table

#: Most labelled documents that the model is fitted on, drawn by a hash of the id.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
#: A word beginning is an insult if its likelihood ratio statistic and its odds are at least these.
MIN_EVIDENCE = 30.0
MIN_ODDS = 8.0

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
NEGATED, REPORTED, AIMED = range(6, 9)
SYMBOLS = range(9)
COUNTED = (INSULT, THREAT, NEGATED, REPORTED, AIMED)

#: Plain words of the four languages of the corpus, by symbol.
WORDS = {
    THREAT: "kill hurt destroy beat stab töten verletzen tuer frapper matar golpear",
    TARGET: "you your he she they him her them du ihr dich euch tu toi vous tú usted ustedes",
    NEGATION: "not never nobody isn't aren't kein keine niemals jamais aucun nunca tampoco",
    REPORT: "said says wrote claimed quoted sagte schrieb behauptete disait écrit dijo escribió",
}
_SYMBOL_OF = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
_CLAUSE_END = re.compile(r"[.!?;\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: (state, symbol) -> (next state, symbol put out); other pairs keep the state and the symbol.
Transducer = dict[tuple[int, int], tuple[int, int]]

#: An insult or threat up to three words after a negation is negated.
NEGATIONS: Transducer = {(s, NEGATION): (3, OTHER) for s in range(4)} | {
    (s, x): (s - 1, NEGATED if x in (INSULT, THREAT) else x) for s in (1, 2, 3) for x in SYMBOLS if x != NEGATION}
#: Everything after a reporting verb is reported speech.
REPORTS: Transducer = {(s, REPORT): (1, OTHER) for s in (0, 1)} | {(1, x): (1, REPORTED) for x in (INSULT, THREAT)}
#: An insult after a word for a person is aimed at that person.
TARGETS: Transducer = {(s, TARGET): (1, OTHER) for s in (0, 1)} | {(1, INSULT): (1, AIMED)}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that reads what ``first`` reads and puts out what ``second`` makes of it."""
    states = [1 + max(s for s, _ in t) for t in (first, second)]
    both = {}
    for a, b, symbol in product(range(states[0]), range(states[1]), SYMBOLS):
        next_a, middle = first.get((a, symbol), (a, symbol))
        next_b, out = second.get((b, middle), (b, middle))
        both[a * states[1] + b, symbol] = (next_a * states[1] + next_b, out)
    return both


GRAMMAR = compose(compose(NEGATIONS, REPORTS), TARGETS)


def word_keys(word: str) -> list[str]:
    """What the lexicon may hold of a word: its beginnings, and itself closed by a mark."""
    return [word[:n] for n in range(4, min(len(word), 8))] + [word + "$"]


def learn_insults(documents: list[tuple[set[str], int]]) -> list[str]:
    """Word keys that mark toxic documents, without those that a shorter key implies."""
    totals = Counter(label for _, label in documents)
    counts = Counter(), Counter()
    for words, label in documents:
        if label:
            counts[1].update({key for word in words for key in word_keys(word)})
    # Even without a clean document, a key needs this many toxic ones for the evidence.
    least = MIN_EVIDENCE / (2 * math.log(len(documents) / totals[1])) if 0 < totals[1] < len(documents) else math.inf
    able = {key: toxic for key, toxic in counts[1].items() if toxic >= least}
    for words, label in documents:
        if not label:
            counts[0].update({key for word in words for key in word_keys(word) if key in able})
    found = []
    for key, toxic in able.items():
        clean = counts[0][key]
        expected = (toxic + clean) * totals[1] / len(documents)
        evidence = 2 * toxic * math.log(toxic / expected) if toxic > expected else 0.0
        odds = (toxic + 0.5) / (totals[1] + 1) / ((clean + 0.5) / (totals[0] + 1))
        if evidence >= MIN_EVIDENCE and odds >= MIN_ODDS:
            found.append(key)
    kept = set(found)
    return sorted(key for key in found if not any(key[:n] in kept for n in range(4, len(key))))


@dataclass
class ClauseScorer:
    """Counts what the grammar puts out for a text and weighs the counts."""

    insults: list[str]
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.keys = set(self.insults)
        self.search = ahocorasick.Automaton()
        for key in {k.rstrip("$") for k in self.insults} | set(WORDS[THREAT].split()):
            self.search.add_word(key, len(key))
        self.search.make_automaton()

    def symbol(self, word: str) -> int:
        if any(key in self.keys for key in word_keys(word)):
            return INSULT
        return _SYMBOL_OF.get(word, OTHER)

    def counts(self, text: str) -> list[int]:
        """How often each of ``COUNTED`` comes out over all clauses of a lower-cased text."""
        total, read_to = Counter(), 0
        for end, size in self.search.iter(text):
            start = end - size + 1
            if start < read_to or (start and text[start - 1].isalpha()):
                continue
            begin = max(text.rfind(mark, read_to, start) for mark in ".!?;\n") + 1 or read_to
            stop = _CLAUSE_END.search(text, start)
            read_to = stop.end() if stop else len(text)
            state = 0
            for word in _WORD.findall(text, begin, read_to):
                state, out = GRAMMAR[state, self.symbol(word)]
                total[out] += 1
        return [total[s] for s in COUNTED]

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """One row for each text: a constant, then the dampened counts."""
        rows = np.array([self.counts(t.lower()) for t in texts], float).reshape(-1, len(COUNTED))
        return np.column_stack([np.ones(len(rows)), np.log1p(rows)])

    def fit(self, texts: list[str], labels: np.ndarray) -> ClauseScorer:
        """Logistic weights by Newton steps, held near zero where labels say little."""
        x, w = self.features(texts), np.zeros(1 + len(COUNTED))
        ridge = np.diag([1e-3] + [0.1] * len(COUNTED))
        for _ in range(50):
            p = _logistic(x @ w)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
            w += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break
        self.weights = w
        return self

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        return _logistic(self.features(texts) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _without_copies(rows: list[tuple[str, int]]) -> list[tuple[set[str], int]]:
    """Word sets of the texts, leaving out texts that share a rare trait with an earlier one.

    Copies would make every word of one toxic text look like an insult.
    """
    seen, kept = set(), []
    for text, label in rows:
        words = _WORD.findall(text.lower())
        runs = [hash(run) for run in zip(words, words[1:], words[2:])] or [hash(tuple(words))]
        traits = {(seed, min(run ^ seed for run in runs)) for seed in (0, 0x5BD1E995F3A7, 0x2545F4914F6CDD1D)}
        if not traits & seen:
            kept.append(({sys.intern(word) for word in words}, label))
        seen |= traits
    return kept


def train(rows: list[tuple[str, int]]) -> ClauseScorer:
    """Fit the lexicon and the weights on texts labelled 1 (toxic) or 0.

    Without a toxic or a clean text, every score is the share of toxic ones.
    """
    labels = np.array([label for _, label in rows], float)
    insults = learn_insults(_without_copies(rows)) if 0 < labels.sum() < len(labels) else []
    return ClauseScorer(insults).fit([text for text, _ in rows], labels)


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> list[tuple[str, int]]:
    """Text and label of at most ``most`` labelled documents, the same ones in every run."""
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
            # An id may have many rows, so the bound holds for the joined ones too.
            .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"), "toxic").limit(most).collect())
    return [(r["text"], r["toxic"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"], r["toxic"]))]


def toxicity_column(text: Column, scorer: ClauseScorer) -> Column:
    """Scores of a text column between 0 and 1; a null text counts as empty."""
    insults, weights = scorer.insults, scorer.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ClauseScorer(insults, weights).scores(t or "" for t in texts.to_pylist()))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    A quarter of the ids, chosen by a checksum, is held out: the model never
    sees their labels.  Rows without an id are scored and not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scorer = train(training_sample(docs, labels.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_column(F.col("text"), scorer).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of the folder, learned from its labels."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
