"""Pairs made from citations and influence in the citation graph, on made-up graphs and the given one."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from edgescore.operators import influence as influence_module
from edgescore.operators.influence import influence
from edgescore.operators.pair_sampling import labelled_pairs
from edgescore.plans import citation_jobs


@pytest.fixture()
def graph(spark):
    """Paper and citation tables from ids and (src, dst) pairs."""
    def make(ids, links):
        return (spark.createDataFrame([(i,) for i in ids], "node_id string"),
                spark.createDataFrame(links, "src_id string, dst_id string"))

    return make


def solved(ids, links, damping=0.85):
    """Influence from the linear equations."""
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    passed = np.zeros((n, n))
    cites = Counter(s for s, _ in links)
    for s, d in links:
        passed[at[d], at[s]] = 1 / cites[s]
    for v in set(ids) - set(cites):
        passed[:, at[v]] = 1 / n
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("list_part", [100_000, 3])
def test_influence_solves_the_equations(graph, scratch, monkeypatch, list_part):
    monkeypatch.setattr(influence_module, "LIST_PART", list_part)
    rng = np.random.default_rng(3)
    ids = [f"p{i}" for i in range(60)]
    # Loops, a paper that cites many, one that nobody cites and some that cite none.
    links = {(ids[a], ids[b]) for a, b in rng.integers(1, 40, (90, 2)) if a != b}
    links |= {("p0", f"p{i}") for i in range(20, 50)} | {("p1", "p2"), ("p2", "p1")}
    found = {r[0]: r[1] for r in influence(*graph(ids, sorted(links)), scratch).collect()}
    assert found == pytest.approx(solved(ids, sorted(links)), rel=1e-4) and math.isclose(sum(found.values()), 1)


def test_influence_of_small_graphs(graph, scratch):
    found = {r[0]: r[1] for r in influence(*graph("AB", [("A", "B")]), f"{scratch}/pair").collect()}
    assert found == pytest.approx({"A": 0.350877, "B": 0.649123}, abs=1e-6)
    assert influence(*graph([], []), f"{scratch}/none").count() == 0
    alone = influence(*graph("ABCD", []), f"{scratch}/alone").collect()
    assert {r["influence"] for r in alone} == {0.25}


def test_links_are_kept_as_numbers(spark, graph, scratch):
    influence(*graph("ABC", [("A", "B"), ("C", "B")]), scratch)
    links = spark.read.parquet(f"{scratch}/links")
    assert links.dtypes == [("place", "bigint"), ("dst", "bigint")] and links.count() == 2


def check_pairs(rows, ids, links):
    pairs = [(r["src_id"], r["dst_id"]) for r in rows]
    drawn = {(r["src_id"], r["dst_id"]) for r in rows if r["label"] == 0}
    assert len(set(pairs)) == len(pairs) and set(pairs) - drawn == set(links)
    assert all(s != d and s in ids and d in ids for s, d in drawn)
    assert len(drawn) == min(len(links), len(ids) * (len(ids) - 1) - len(links))


def test_pairs_of_small_graphs(graph, scratch):
    for number, (ids, links) in enumerate([
            ("ABC", [("A", "B")]), ("AB", [("A", "B"), ("B", "A")]), ("A", []), ([], []),
            ("ABC", [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C")])]):
        check_pairs(labelled_pairs(*graph(ids, links), f"{scratch}/{number}").collect(), set(ids), links)


def test_pairs_without_citation_are_drawn_evenly(graph, scratch):
    ids = [f"p{i:04}" for i in range(400)]
    # A third of the citations name one paper.
    links = [(i, "p0000") for i in ids[1:]] + [(ids[i], ids[j]) for i in range(100, 180) for j in range(1, 11)]
    rows = labelled_pairs(*graph(ids, links), scratch).collect()
    check_pairs(rows, set(ids), links)
    m, free = len(links), 400 * 399 - len(links)
    cited = Counter(s for s, _ in links)
    for end in ("src_id", "dst_id"):
        taken = cited if end == "src_id" else Counter(d for _, d in links)
        for part in (set(ids[:100]), set(ids[300:]), set(ids[::2])):
            share = sum(399 - taken[i] for i in part) / free
            drawn = sum(r["label"] == 0 and r[end] in part for r in rows)
            assert abs(drawn - m * share) <= 5 * math.sqrt(m * share * (1 - share)) + 1
    tested = sum(r["part"] == "test" for r in rows)
    assert abs(tested - 0.2 * len(rows)) <= 5 * math.sqrt(0.16 * len(rows)) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_on_the_given_graph(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    restored = citation_jobs.restore_citation_ids(spark, folder).collect()
    links = {(r[2], r[3]) for r in restored if r[2] is not None and r[3] is not None and r[2] != r[3]}
    ids = {r[0] for r in spark.read.parquet(f"{folder}/papers.parquet").select("node_id").collect()} - {None}
    check_pairs(citation_jobs.make_pairs_from_citations(spark, folder).collect(), ids, links)
    found = {r[0]: r[1] for r in citation_jobs.rank_papers_by_influence(spark, folder).collect()}
    assert found == pytest.approx(solved(sorted(ids), sorted(links)), rel=1e-4)
