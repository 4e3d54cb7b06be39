"""Wallet transfer graph: connected components and PageRank.

Both are iterative DataFrame jobs over an edge table that stays distributed;
each round is cut from its lineage with ``checkpoint()`` under the shared
checkpoint folder, so a lost executor recomputes at most one round.

Components use the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every round
is a group-by minimum and a join, and the graph converges to one star per
component centred on its smallest node in O(log n) rounds.  A hub with
millions of neighbours is only a skewed group, which the minimum combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.scalar import is_wallet
from chainsift.session import ensure_checkpoint_dir


def wallet_edges(txs: DataFrame) -> DataFrame:
    """Directed wallet-to-wallet edges (src, dst, weight = transactions)."""
    return (txs.where(is_wallet("from_address") & is_wallet("to_address")
                      & (F.col("from_address") != F.col("to_address")))
            .groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour above u to the smallest of u's neighbourhood."""
    nb = _both_ways(e)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (nb.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its lower neighbours to the smallest of them."""
    lower = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = (lower.join(low, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("a"), F.col("m").alias("b")))
    centres = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centres).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge of the undirected graph
    ``edges(src, dst)``; a component is named by its smallest node."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
         .distinct().checkpoint())
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        # Converged when the edges form stars: no target is itself linked
        # onward, and no node has two targets.
        onward = nxt.join(nxt.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        split = nxt.groupBy("a").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
        e = nxt
        if onward.isEmpty() and split.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    parent = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.join(parent, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def wallet_components(txs: DataFrame) -> DataFrame:
    """Wallets joined by direct transfers: address, component, component_size."""
    cc = connected_components(wallet_edges(txs).select("src", "dst"))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component").select(F.col("node").alias("address"), "component",
                                              "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 300, check_every: int = 5,
             links_together: int = 1_000_000) -> DataFrame:
    """PageRank over weighted directed ``edges(src, dst, weight)``.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
              + dangling mass / N), summing to 1.  Power iteration runs until
    the L1 change is below ``tol``; the dangling mass is a scalar subquery
    of each round, so a round is one checkpointed job.

    The links of a busy node are dealt to parts of about ``links_together``, and
    its rank is sent to each part, so no task holds all of them.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out = (edges.groupBy("src").agg(
        F.sum("weight").alias("out_w"),
        F.ceil(F.count(F.lit(1)) / links_together).cast("int").alias("parts")).checkpoint())
    links = (edges.join(out, "src")
             .select("src", F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part"), "dst",
                     (F.col("weight") / F.col("out_w")).alias("p"))
             .repartition("src", "part").checkpoint())
    # A node without links of its own has no parts.
    nodes = (edges.select(F.col("dst").alias("node"), F.lit(0).alias("parts"))
             .unionByName(out.select(F.col("src").alias("node"), "parts"))
             .groupBy("node").agg(F.max("parts").alias("parts")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    rank = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for i in range(1, max_rounds + 1):
        dangling = rank.where("parts = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        sent = rank.where("parts > 0").select(
            F.col("node").alias("src"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "rank")
        contrib = (links.join(sent, ["src", "part"]).groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new = (nodes.join(contrib, "node", "left")
               .select("node", "parts", (F.lit((1 - damping) / n)
                                         + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n))
                       .alias("rank"))
               .checkpoint())
        if i % check_every == 0:
            change = (new.join(rank.select("node", F.col("rank").alias("old")), "node")
                      .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            rank = new
            if change is not None and change < tol:
                return rank.select("node", "rank")
        else:
            rank = new
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")


def wallet_rank(txs: DataFrame, **kw) -> DataFrame:
    """PageRank of wallets over transfer counts: address, rank."""
    r = pagerank(wallet_edges(txs), **kw)
    return r.select(F.col("node").alias("address"), "rank")


def hops_to_exchange(transfers: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Fewest transfers from each wallet to an exchange, and that exchange.

    ``transfers`` has src and dst, ``exchanges`` address and exchange.  The
    search walks transfers backwards, one length a round, until a round finds
    no new wallet; of several exchanges at the same length the first by name
    counts.  Every round is checkpointed.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    links = transfers.select("src", "dst").distinct().checkpoint()
    front = (exchanges.groupBy("address").agg(F.min("exchange").alias("exchange"))
             .select("address", F.lit(0).alias("hops"), "exchange").checkpoint())
    found = front
    hops = 0
    while not front.isEmpty():
        hops += 1
        front = (links.join(front.select(F.col("address").alias("dst"), "exchange"), "dst")
                 .groupBy(F.col("src").alias("address")).agg(F.min("exchange").alias("exchange"))
                 .join(found, "address", "left_anti")
                 .select("address", F.lit(hops).alias("hops"), "exchange").checkpoint())
        found = found.unionByName(front).checkpoint()
    return found
