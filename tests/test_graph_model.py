"""Graph jobs against brute force; the failure model against its baseline."""

from __future__ import annotations

import os

import numpy as np
import pytest

from chainsift.operators import graph as G
from chainsift.operators import models as M
from chainsift.plans import jobs
from chainsift.plans.views import transactions_by_hash
from chainsift.sources.tables import read_table


def _edges(spark, root):
    txs = transactions_by_hash(read_table(spark, root, "chain_txs"),
                               ["from_address", "to_address"])
    return [(r.src, r.dst, r.weight) for r in G.wallet_edges(txs).collect()]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in parent}
    members = {}
    for x, c in comp.items():
        members.setdefault(c, []).append(x)
    smallest = {c: min(v) for c, v in members.items()}
    return {x: (smallest[c], len(members[c])) for x, c in comp.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    want = _union_find(_edges(spark, root))
    got = {r.address: (r.component, r.component_size)
           for r in jobs.wallet_transfer_components(spark, root).collect()}
    assert got == want


def test_components_of_built_graph(spark):
    # Two chains and a triangle, built so that the smallest node is not the
    # first seen and a hub links many nodes.
    rows = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("z", "y"), ("y", "x"), ("x", "z"),
            ("h", "p1"), ("h", "p2"), ("h", "p3"), ("p3", "g")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    got = {r.node: r.component for r in G.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x",
                   "z": "x", "g": "g", "h": "g", "p1": "g", "p2": "g", "p3": "g"}


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[b], idx[a]] += c
        out[idx[a]] += c
    m = np.zeros((n, n))
    for j in range(n):
        if out[j] > 0:
            m[:, j] = w[:, j] / out[j]
        else:
            m[:, j] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {nodes[i]: r[i] for i in range(n)}


def test_rank_matches_exact_solution(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    want = _exact_pagerank(_edges(spark, root))
    got = {r.address: r.rank for r in jobs.wallet_rank(spark, root).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-10


def test_rank_with_the_links_of_a_busy_wallet_in_several_parts(spark):
    # Made-up transfers: one wallet sends to forty others, some of which answer.
    edges = [("hub", f"w{i}", 1 + i % 4) for i in range(40)] + [(f"w{i}", "hub", 2) for i in range(0, 40, 3)]
    edges += [("w1", "w2", 5), ("w2", "w1", 1)]
    want = _exact_pagerank(edges)
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.rank for r in G.pagerank(df, tol=1e-6, links_together=3).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-5


def _auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_failure_model_beats_baseline(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = jobs.failure_risk_model(spark, root).collect()
    txs = transactions_by_hash(read_table(spark, root, "chain_txs"),
                               ["hash", "block_number", "to_address"])
    base = M.baseline_scores(txs, read_table(spark, root, "tx_receipts")).collect()
    assert {r.hash for r in got} == {r.hash for r in base}
    assert all(0.0 <= r.p_fail <= 1.0 for r in got)
    auc = _auc([r.label for r in got], [r.p_fail for r in got])
    base_auc = _auc([r.label for r in base], [r.p_fail for r in base])
    assert auc >= base_auc - 0.01, (auc, base_auc)
