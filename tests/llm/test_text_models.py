"""Toxicity grammar, n-gram scores and repeated passages."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgescore.llm import backoff_scores as language_model
from edgescore.llm.backoff_scores import BACKOFF, backoff_scores, ngram_requests, word_slices
from edgescore.llm.toxicity import COUNTED, INSULT, NEGATED, REPORTED, AIMED, ClauseScorer, score_toxicity, training_sample


def test_grammar_tells_clauses_apart():
    scorer = ClauseScorer(["idio"])

    def out(text):
        return {s: n for s, n in zip(COUNTED, scorer.counts(text)) if n}

    assert out("what an idiot. fine.") == {INSULT: 1}
    assert out("he is not an idiot") == {NEGATED: 1}
    assert out("she said an idiot did it; idiots!") == {REPORTED: 1, INSULT: 1}
    assert out("you idiot") == {AIMED: 1}
    assert out("unidiotic") == out("") == {}


def test_learned_insults_hold_on_unseen_documents(spark, sentence):
    # Made-up texts; toxic ones hold a made-up insult with varying endings.
    rng = random.Random(2)
    rows = []
    for i in range(800):
        words, toxic = sentence(i, 40).split(), int(rng.random() < 0.3)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(40), rng.choice(["zorky", "zorkish", "zorker", "vlimp"]))
        rows.append((i, " ".join(words), toxic))
    rows += [(900, None, 0), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    joined = found.join(table, "doc_id").filter("held_out AND toxic IS NOT NULL")
    assert joined.count() > 150 and joined.filter("predicted <> toxic").count() <= 2
    assert found.filter("score BETWEEN 0 AND 1").count() == len(rows)
    empty = score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert empty.filter("score IS NULL").count() == 0


@pytest.mark.parametrize("common", [0, 150_000])
def test_scores_follow_the_counts(make_docs, common):
    # Beside much text of one word, the others are rare but keep their counts and contexts.
    rows = [(1, "a b c a b c"), (2, "a b c d"), (3, None), (4, " "), (5, "b a"), (6, "a b c d"), (7, "z " * common)]
    docs = {i: (t or "").split() for i, t in rows}
    grams = [Counter(tuple(w[i:i + n]) for w in docs.values() for i in range(len(w) - n + 1)) for n in (1, 2, 3)]
    total = sum(grams[0].values())

    def score(context, word):
        gram = (*context, word)
        if not context:
            return grams[0][gram] / total
        if grams[len(context)][gram] >= 2:
            return grams[len(context)][gram] / grams[len(context) - 1][context]
        return BACKOFF * score(context[1:], word)

    for row in backoff_scores(make_docs(rows)).collect():
        words = docs[row["doc_id"]]
        expected = sum(math.log(score(tuple(words[max(0, i - 2):i]), w)) for i, w in enumerate(words))
        assert row["n_words"] == len(words) and row["log_score"] == pytest.approx(expected)
    assert backoff_scores(make_docs([])).count() == 0


def test_scores_do_not_depend_on_slices_and_buckets(make_docs, sentence, monkeypatch):
    docs = make_docs([(i, sentence(i % 7, 9)) for i in range(20)] + [(3, "a b"), (None, "a b c"), (None, None)])
    expected = {r["doc_id"]: (r["n_words"], pytest.approx(r["log_score"])) for r in backoff_scores(docs).collect()}
    monkeypatch.setattr(language_model, "SLICE_WORDS", 10)
    monkeypatch.setattr(language_model, "BUCKET_NGRAMS", 20)
    assert {r["doc_id"]: (r["n_words"], r["log_score"]) for r in backoff_scores(docs).collect()} == expected


def test_counting_moves_little_more_than_the_text(make_docs, sentence):
    # Made-up words that hardly repeat are the hardest to pack.
    texts = [sentence(i, 2000) for i in range(40)]
    slices = word_slices(make_docs(list(enumerate(texts))).coalesce(1)).withColumn("slice", F.lit(0).cast("long"))
    size = F.aggregate(F.concat("keys", "counts"), F.lit(0), lambda n, part: n + F.length(part))
    assert ngram_requests(slices, 4).agg(F.sum(size)).first()[0] < 3.5 * sum(map(len, texts))


def test_repeated_ids_do_not_widen_the_training_sample(spark, make_docs, sentence):
    docs = make_docs([(1, sentence(i, 5)) for i in range(200)] + [(i, sentence(i, 5)) for i in range(2, 30)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 30)], "doc_id long, toxic int")
    found = training_sample(docs, labels, 10)
    assert len(found) == 10 and found == training_sample(docs.repartition(7), labels, 10)
    every = training_sample(docs, labels.filter("doc_id > 1"), 100)
    assert sorted(every) == sorted((sentence(i, 5), i % 2) for i in range(2, 30))
