"""Integer codes of token occurrences: exact, the same after a retry, and as good as words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgescore.functions.text import tagged_overlap
from edgescore.operators import pairs as P
from edgescore.operators import text_prep as T

SCHEMA = "node_id string, year string, title string, authors string, journal string, abstract string"


@pytest.fixture()
def papers(spark):
    rng = random.Random(8)

    def text(words):
        return " ".join(rng.choice(["string", "field", "Gauge", "", "the", "ünit"]) for _ in range(words))

    rows = [(str(i), "2001", text(6), "Ann,Bob,Ann", None, text(i)) for i in range(40)] + [("x", *[None] * 5)]
    return spark.createDataFrame(rows, SCHEMA)


def test_overlaps_of_codes_equal_overlaps_of_words(papers):
    nodes = T.tokenize(papers)
    words = {r.node_id: (r.title_clean, r.authors_tokens, r.abstract_clean) for r in nodes.collect()}
    coded = P.coded_papers(nodes)
    left, right = (coded.select(*[F.col(c).alias(f"{side}_{c}") for c in coded.columns]) for side in "ab")
    pairs = left.join(right, F.col("a_node_id") <= F.col("b_node_id")).select("a_node_id", "b_node_id", *[
        tagged_overlap(f"a_{c}_codes", f"b_{c}_codes") for c in ("title", "authors", "abstract")]).collect()
    assert len(pairs) == 41 * 42 // 2
    for a, b, *found in pairs:
        assert found == [sum((Counter(x) & Counter(y)).values()) for x, y in zip(words[a], words[b])]


def test_recomputed_rows_get_the_same_codes(papers):
    first = P.with_overlap_inputs(T.tokenize(papers)).select("node_id", "abstract_codes")
    again = P.with_overlap_inputs(T.tokenize(papers.repartition(5, "abstract"))).select("node_id", "abstract_codes")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_a_seed_with_shared_codes_is_given_up(spark, papers, monkeypatch):
    row = "authors_codes array<long>, authors_checks array<long>, title_codes array<long>, title_checks array<long>, " \
          "abstract_codes array<long>, abstract_checks array<long>"
    good, bad = ([1, 2], [5, 6], [1], [5], [], []), ([1], [5], [2], [6], [2], [7])
    assert P.codes_are_exact(spark.createDataFrame([good, good], row))
    assert not P.codes_are_exact(spark.createDataFrame([good, bad], row))
    answers = iter([False, True])
    monkeypatch.setattr(P, "codes_are_exact", lambda coded: next(answers))
    found = P.coded_papers(T.tokenize(papers)).select("title_codes").collect()
    second = P.with_overlap_inputs(T.tokenize(papers), seed=1).select("title_codes").collect()
    assert sorted(found) == sorted(second)
    monkeypatch.setattr(P, "codes_are_exact", lambda coded: False)
    with pytest.raises(RuntimeError):
        P.coded_papers(T.tokenize(papers))


@pytest.mark.parametrize("bits", [31, 3])
def test_pairs_carry_short_codes_that_tell_all_tokens_apart(spark, papers, monkeypatch, bits):
    monkeypatch.setattr(P, "SHORT_BITS", bits)  # with 3 bits, most codes start like another one
    nodes = T.tokenize(papers)
    words = {r.node_id: (r.title_clean, r.authors_tokens, r.abstract_clean) for r in nodes.collect()}
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "src_id string, dst_id string")
    joined = P.attach_both(pairs, P.coded_papers(nodes), attributes=False)
    assert {t for c, t in joined.dtypes if c.endswith("_codes")} == {"array<int>"}
    found = joined.select("src_id", "dst_id", *[
        tagged_overlap(f"src_{c}_codes", f"dst_{c}_codes") for c in ("title", "authors", "abstract")]).collect()
    assert len(found) == 41 * 41
    for a, b, *shared in found:
        assert shared == [sum((Counter(x) & Counter(y)).values()) for x, y in zip(words[a], words[b])]


def test_rare_codes_travel_beside_frequent_ones(spark, papers, monkeypatch):
    monkeypatch.setattr(P, "FREQUENT_CODES", 20)
    nodes = T.tokenize(papers)
    words = {r.node_id: r.abstract_clean for r in nodes.collect()}
    coded = P.coded_papers(nodes)
    numbers = Counter(n for r in coded.select("abstract_short").collect() for n in r.abstract_short)
    assert min(n for n, _ in numbers.most_common(10)) >= -20 and max(numbers) >= 0
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "src_id string, dst_id string")
    found = P.attach_both(pairs, coded, attributes=False).select(
        "src_id", "dst_id", tagged_overlap("src_abstract_codes", "dst_abstract_codes")).collect()
    assert len(found) == 41 * 41
    assert all(shared == sum((Counter(words[a]) & Counter(words[b])).values()) for a, b, shared in found)


def test_small_numbers_are_packed_apart(spark):
    lists = [[], None, [-1, -128, -129, -32768, -32769, 0, 7, 1 << 30]]
    side = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "id int, codes array<int>")
    packed = P.packed_lists(side)
    assert [tuple(map(len, r.codes)) if r.codes else None for r in packed.orderBy("id").collect()] == [
        (0, 0), None, (4, 4)]
    found = P.unpacked_lists(packed, side).orderBy("id").collect()
    assert [r.codes and sorted(r.codes) for r in found] == [x and sorted(x) for x in lists]
