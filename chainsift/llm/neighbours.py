"""Approximate nearest neighbours by inner product on an NN-descent graph.

The graph links every distinct vector to its nearest ones.  It starts from
groups of vectors on the same side of random planes and improves by rounds of
joins: whoever shares a neighbour is compared, since neighbours of neighbours
are likely neighbours.  The start thins out as a table grows, so the rounds go
on until few links change; two vectors that met in an earlier round are not
compared again.  A query walks the graph greedily: from a few entry
points it keeps expanding the best vectors seen until none of them is new.

Inner product is made a distance by one more coordinate that gives all vectors
the same length; for unit vectors it is zero.  Beside a much longer vector that
coordinate would be all that counts, so vectors of similar length form a band
with a graph of its own, and a query walks the graph of every band.  Vectors travel between tasks in
half precision; final scores are computed on the original vectors in double
precision.

Edge cases: null, zero or non-finite vectors, those with a null component and
those of another length than most take no part; equal vectors are one node of
the graph, and each of them is found; a repeated id counts once, with its
smallest vector; fewer candidates than asked for give all of them; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.session import ensure_checkpoint_dir

DEGREE = 40          # neighbours kept for a vector
TREES = 20           # random partitions that the graph starts from
LEAF = 2048          # vectors compared with each other in one of their parts
ROUNDS = 15          # most rounds of descent
SETTLED = 0.02       # descent ends when fewer than this share of links are new
ENTRIES = 256        # sampled entry points, sent to every task
PER_PART = 8         # nearest vectors that a vector takes from one part
BEAM = 128           # best vectors a query remembers
WIDTH = 24           # vectors a query expands in one round
STEPS = 30           # most rounds of a search
SEED = 7
BAND = 4.0           # how much longer the longest vector of a band may be than the shortest


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared; one row per id."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    good = rows.where(F.col(key).isNotNull() & whole & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (good.where(F.size("vector") == (length["n"] if length else 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def best(rows: DataFrame, group: str, most: int, order: list) -> DataFrame:
    """The first ``most`` rows of each group; Spark cuts groups before the shuffle."""
    return (rows.withColumn("_n", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("_n") <= most).drop("_n"))


def half(vectors: np.ndarray) -> list[bytes]:
    return [v.tobytes() for v in vectors.astype(np.float16)]


def matrix(packed) -> np.ndarray:
    """Half-precision vectors as rows of a float32 matrix."""
    return np.frombuffer(b"".join(packed), np.float16).reshape(len(packed), -1).astype(np.float32)


def pack(longest: float = 1.0, asked: bool = False):
    """UDF: a vector scaled by the longest length, a query by its own, with one
    more coordinate: what makes every length 1, or 0 for a query, so that
    products keep their order."""
    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
            x = x / np.abs(x).max(axis=1, keepdims=True, initial=0) if asked else x / longest
            x = x / np.linalg.norm(x, axis=1, keepdims=True) if asked else x
            rest = np.zeros(len(x)) if asked else np.sqrt(np.clip(1 - (x * x).sum(axis=1), 0, None))
            yield pd.Series(half(np.column_stack([x, rest])), dtype=object)

    return packed


def compare(group: DataFrame, degree: int) -> DataFrame:
    """Links (id, other, score) between the members of each row's arrays
    ``ids``, ``packed``, ``least`` and ``fresh``: each member's best ``degree``
    others that score above what it needs.  Of two members one must be fresh."""
    @F.pandas_udf("id array<long>, other array<long>, score array<float>")
    def links(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            out = []
            for ids, packed, least, fresh in zip(*columns):
                x, known = matrix(packed), np.flatnonzero(~np.asarray(fresh, bool))
                scores = x @ x.T
                np.fill_diagonal(scores, -np.inf)
                scores[np.ix_(known, known)] = -np.inf
                if len(ids) > degree:
                    cut = np.partition(scores, len(ids) - degree, axis=1)[:, len(ids) - degree]
                    scores[scores < cut[:, None]] = -np.inf
                a, b = np.nonzero(scores > np.asarray(least, np.float32)[:, None])
                out.append((ids[a], ids[b], scores[a, b]))
            yield pd.DataFrame(out, columns=["id", "other", "score"])

    return (group.where((F.size("ids") > 1) & F.exists("fresh", lambda f: f))
            .select(links("ids", "packed", "least", "fresh").alias("l"))
            .select(F.explode(F.arrays_zip("l.id", "l.other", "l.score")).alias("l"))
            .select("l.*").toDF("id", "other", "score"))


def gathered(members: DataFrame, *keys: str) -> DataFrame:
    """One row per group with the arrays that :func:`compare` reads."""
    return (members.groupBy(*keys)
            .agg(F.collect_list(F.struct("id", "packed", "least", "fresh")).alias("m"))
            .select(F.col("m.id").alias("ids"), F.col("m.packed").alias("packed"),
                    F.col("m.least").alias("least"), F.col("m.fresh").alias("fresh")))


def first_links(nodes: DataFrame, count: int, dims: int, degree: int) -> DataFrame:
    """Links within parts of about ``LEAF`` vectors cut by random planes.  A
    part that holds more is dealt into several."""
    planes = max(0, int(np.ceil(np.log2(max(1, count) / LEAF))))
    cuts = np.random.default_rng(SEED).normal(size=(TREES, planes, dims + 1)).astype(np.float32)

    @F.pandas_udf("array<long>")
    def sides(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = 1 << np.arange(planes, dtype=np.int64)
        for packed in batches:
            x = matrix(packed.tolist()) if len(packed) else np.zeros((0, dims + 1), np.float32)
            yield pd.Series(list(np.stack([(x @ c.T > 0) @ weights for c in cuts], axis=1)),
                            dtype=object)

    placed = nodes.select("id", "packed", F.lit(float("-inf")).cast("float").alias("least"),
                          F.posexplode(sides("packed")).alias("tree", "part")).checkpoint()
    crowded = (placed.groupBy("tree", "part").count().where(F.col("count") > 2 * LEAF)
               .select("tree", "part", F.ceil(F.col("count") / LEAF).alias("deals")))
    dealt = placed.join(crowded, ["tree", "part"], "left").withColumn(
        "deal", F.coalesce(F.pmod(F.xxhash64("id"), F.col("deals")), F.lit(0)))
    dealt = dealt.withColumn("fresh", F.lit(True))
    return compare(gathered(dealt, "tree", "part", "deal"), degree if planes == 0 else PER_PART)


def neighbour_graph(nodes: DataFrame, count: int, dims: int, degree: int = DEGREE) -> DataFrame:
    """(id, other, score): each node's nearest nodes by NN-descent.
    ``nodes`` has (id, packed), ``count`` rows of ``dims`` + 1 coordinates."""
    order = [F.desc("score"), "other"]
    graph = (best(first_links(nodes, count, dims, degree).distinct(), "id", degree, order)
             .withColumn("fresh", F.lit(True)).checkpoint())
    for _ in range(ROUNDS if count > LEAF else 0):
        # Who shares neighbour "at": its own neighbours, and those it is near to.
        back = best(graph.select(F.col("other").alias("at"), "id", "score", "fresh"), "at", degree,
                    [F.desc("score"), "id"])
        around = (graph.select(F.col("id").alias("at"), F.col("other").alias("id"), "fresh")
                  .unionByName(back.select("at", "id", "fresh"))
                  .groupBy("at", "id").agg(F.max("fresh").alias("fresh")))
        least = graph.groupBy("id").agg(F.when(F.count("*") >= degree, F.min("score"))
                                        .otherwise(float("-inf")).cast("float").alias("least"))
        met = compare(gathered(around.join(nodes.join(least, "id"), "id"), "at"), degree)
        merged = (graph.withColumn("fresh", F.lit(False)).unionByName(met.withColumn("fresh", F.lit(True)))
                  .groupBy("id", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")))
        graph = best(merged, "id", degree, order).checkpoint()
        if graph.where("fresh").count() <= SETTLED * degree * count:
            break
    return graph.drop("fresh")


def walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, entries: pd.DataFrame) -> DataFrame:
    """(query, id): the ``BEAM`` best nodes that each query (query, packed)
    finds from the entry points and, if the query is itself a node, from there.

    A query is one row with the arrays ``ids``, ``scores`` and ``done`` of what
    it remembers, best first; each step brings it the vectors next to the best
    ``WIDTH`` that it has not expanded yet.
    """
    entry_ids, entry_vectors = entries["id"].to_numpy(np.int64), matrix(entries["packed"].tolist())
    state = "ids array<long>, scores array<float>, done array<boolean>"

    def remembered(ids: np.ndarray, scores: np.ndarray, done: np.ndarray) -> tuple:
        top = np.lexsort((ids, -scores))[:BEAM]
        return ids[top], scores[top], done[top]

    @F.pandas_udf(state)
    def enter(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for packed in batches:
            yield pd.DataFrame([remembered(entry_ids, entry_vectors @ matrix([p])[0],
                                           np.zeros(len(entry_ids), bool)) for p in packed],
                               columns=["ids", "scores", "done"])

    @F.pandas_udf(state)
    def advance(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            out = []
            for packed, ids, scores, done, met, vectors in zip(*columns):
                opened = np.flatnonzero(~done.astype(bool))[:WIDTH]
                done = done.astype(bool)
                done[opened] = True
                if met is not None and len(met):
                    new, first = np.unique(met, return_index=True)
                    fresh = ~np.isin(new, ids)
                    new, first = new[fresh], first[fresh]
                    if len(new):
                        found = matrix([vectors[i] for i in first]) @ matrix([packed])[0]
                        ids, scores = np.append(ids, new), np.append(scores, found)
                        done = np.append(done, np.zeros(len(new), bool))
                out.append(remembered(ids, scores, done))
            yield pd.DataFrame(out, columns=["ids", "scores", "done"])

    # Links lead both ways, but from a much-linked vector to its nearest only.
    back = best(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "score"),
                "id", DEGREE, [F.desc("score"), "other"])
    links = graph.unionByName(back).select("id", "other").distinct().checkpoint()
    beam = (queries.select("query", "packed", enter("packed").alias("s"))
            .select("query", "packed", "s.*").checkpoint())
    own = queries.join(nodes.select(F.col("id").alias("query")), "query").select(
        "query", F.col("query").alias("id"))
    for step in range(STEPS):
        waiting = F.slice(F.filter(F.arrays_zip("ids", "done"), lambda n: ~n["done"]), 1, WIDTH)
        front = beam.select("query", F.explode(waiting).alias("n")).select("query", "n.ids")
        front = front.withColumnRenamed("ids", "id")
        if step == 0:
            front = front.unionByName(own)
        elif front.isEmpty():
            break
        met = (front.join(links, "id").select("query", F.col("other").alias("id")).distinct()
               .join(nodes.withColumnRenamed("packed", "there"), "id")
               .groupBy("query").agg(F.collect_list(F.struct("id", "there")).alias("m")))
        beam = (beam.join(met, "query", "left")
                .select("query", "packed", advance("packed", "ids", "scores", "done", F.col("m.id"),
                                                   F.col("m.there")).alias("s"))
                .select("query", "packed", "s.*").checkpoint())
    return beam.select("query", F.explode("ids").alias("id"))


def inner_product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def nearest(rows: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that satisfies ``queries``
    the ``k`` other rows of largest inner product, ties to the smaller id."""
    ensure_checkpoint_dir(rows.sparkSession)
    usable = usable_vectors(rows, key, vector).checkpoint()
    # One node per distinct vector, named by its smallest id; of its ids the
    # first k + 1 can ever be asked for.
    copies = best(usable.withColumn("same", F.xxhash64("vector")), "vector", k + 1, ["id"])
    node = F.min("id").over(Window.partitionBy("vector"))
    # Divided by its largest component first, so no square leaves the range of doubles.
    top = F.array_max(F.transform("vector", F.abs))
    unit = F.transform("vector", lambda x: x / top)
    copies = (copies.select("id", node.alias("node"), "vector",
                            (top * F.sqrt(inner_product(unit, unit))).alias("length")).checkpoint())
    # The usual length lies in the middle of a band, so equal lengths share one.
    usual = copies.agg(F.percentile_approx("length", 0.5)).first()[0] or 1.0
    copies = copies.withColumn("band", F.round(F.log(F.col("length") / usual) / float(np.log(BAND))))
    asked = (usable.join(rows.where(queries).select(F.col(key).cast("long").alias("id")).distinct(), "id")
             .select(F.col("id").alias("query"), F.col("vector").alias("asked")).checkpoint())
    packed_queries = asked.select("query", pack(asked=True)("asked").alias("packed"))
    found = asked.select("query", F.col("query").alias("id")).limit(0)
    bands = copies.where("id = node").groupBy("band").agg(
        F.max("length").alias("longest"), F.count(F.lit(1)).alias("count"), F.max(F.size("vector")).alias("dims"))
    for band in bands.orderBy("band").collect():
        nodes = (copies.where((F.col("id") == F.col("node")) & (F.col("band") == band["band"]))
                 .select("id", pack(band["longest"])("vector").alias("packed")).checkpoint())
        graph = neighbour_graph(nodes, band["count"], band["dims"])
        entries = nodes.orderBy(F.xxhash64("id")).limit(ENTRIES).toPandas()
        found = found.unionByName(walk(graph, nodes, packed_queries, entries))
    score = inner_product(F.col("asked"), F.col("vector"))
    answers = (found.withColumnRenamed("id", "node").join(copies, "node")
               .where("id != query").join(asked, "query")
               .select(F.col("query").alias("query_id"), F.col("id").alias("vec_id"), score.alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
