"""The reply graph and iterative graph algorithms over it.

Edges run from a post's author to the account it replies to. Iterative algorithms
keep the edge table persisted and cut the lineage of their state every few rounds by
checkpointing into the session's shared checkpoint folder, so a lost executor replays
at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.workfiles import stored


def reply_edges(tweets: DataFrame) -> DataFrame:
    """``source``, ``target``, ``weight``: reply rows per (author, replied-to account)."""
    return (
        tweets.where(F.col("username").isNotNull() & F.col("IN_REPLY_TO_SCREEN_NAME_1").isNotNull())
        .groupBy(F.col("username").alias("source"), F.col("IN_REPLY_TO_SCREEN_NAME_1").alias("target"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def _cut_lineage(df: DataFrame, round_no: int, every: int) -> DataFrame:
    """``df`` persisted; every ``every`` rounds also checkpointed into the shared
    checkpoint folder, which cuts its plan and lineage. Persisting first lets the
    checkpoint write from the cache instead of computing ``df`` a second time."""
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if every and round_no % every == 0:
        from buzzlens.session import checkpoint_dir

        checkpoint_dir(df.sparkSession)
        cut = kept.checkpoint(eager=True)
        kept.unpersist()
        return cut.persist(StorageLevel.MEMORY_AND_DISK)
    return kept


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 200,
    checkpoint_every: int = 4,
) -> DataFrame:
    """Weighted PageRank of ``edges`` (``source``, ``target``, ``weight``).

    Nodes are all names in either column. A node without outgoing weight spreads its
    score evenly over all nodes; teleport is uniform; scores sum to 1. Power iteration
    runs until the largest relative change of a score is below ``tolerance``, and fails
    if ``max_rounds`` do not suffice; the
    remaining error is then about ``tolerance * damping / (1 - damping)`` relative. The edge
    table is kept with each source's share of its outgoing weight; each round is one
    join of scores to edges and one aggregate per target, and one small aggregate
    returns the round's largest change and the next round's dangling mass. The score
    table is checkpointed every few rounds, so plans stay short.
    """
    from pyspark import StorageLevel

    spark = edges.sparkSession
    edges = stored(edges)
    e = edges.where(F.col("weight") > 0)
    out_w = e.groupBy("source").agg(F.sum("weight").alias("_out"))
    links = (
        e.join(out_w, "source")
        .select("source", "target", (F.col("weight") / F.col("_out")).alias("p"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = (
        edges.select(F.col("source").alias("node"))
        .union(edges.select(F.col("target").alias("node")))
        .distinct()
        .join(out_w.select(F.col("source").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "username string, score double")
    ranks = nodes.withColumn("score", F.lit(1.0 / n)).persist(StorageLevel.MEMORY_AND_DISK)
    dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for round_no in range(1, max_rounds + 1):
        contrib = (
            ranks.select(F.col("node").alias("source"), "score")
            .join(links, "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        )
        new = (
            ranks.select("node", "has_out", F.col("score").alias("_old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "has_out",
                "_old",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling / n))
                ).alias("score"),
            )
        )
        new = _cut_lineage(new, round_no, checkpoint_every)
        # One pass gives the convergence test and the next round's dangling mass.
        stats = new.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new.drop("_old")
        dangling = stats["dangling"]
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    links.unpersist()
    nodes.unpersist()
    return ranks.select(F.col("node").alias("username"), "score")


def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct (a, b) with a < b of the undirected edges, self-loops removed."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star step followed by one small-star step."""
    both = _both_ways(edges)
    # Large star: every larger neighbour links to the smallest of the closed neighbourhood.
    nearest = both.groupBy("a").agg(F.min("b").alias("_mb")).select("a", F.least("a", "_mb").alias("m"))
    large = _undirected(
        both.where(F.col("b") > F.col("a")).join(nearest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    # Small star: every smaller neighbour, and the node itself, links to their smallest.
    smallest = large.groupBy("b").agg(F.min("a").alias("m"))
    return _undirected(
        large.join(smallest.hint("merge"), "b").select("a", F.col("m").alias("b")).union(smallest.select(F.col("b").alias("a"), F.col("m").alias("b")))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-free checksum; equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(pairs: DataFrame, node: str = "username", max_rounds: int = 100) -> DataFrame:
    """``node``, ``component`` (smallest node of its component) for every node.

    ``pairs`` has columns ``a`` and ``b`` of one type; edges are undirected, and a pair
    of equal nodes only states that the node exists. ``pairs`` is computed once.
    Alternates the large-star and small-star rounds of Kiveris et al. (2014), which
    turn every component into a star around its smallest node in a logarithmic number
    of rounds, until a round changes nothing. Each round is a per-node minimum (a
    partial aggregate, so hub nodes are cheap) and a join of the edges to those
    minima, stored so that the next round starts from files. The joins sort both
    sides, as broadcast tables would pass through Spark's driver and pile up there.
    Raises if ``max_rounds`` do not suffice; an unfinished labelling is never returned.
    """
    links = stored(pairs.select("a", "b"))
    edges = stored(_undirected(links))
    seen = _fingerprint(edges)
    for _ in range(max_rounds):
        edges = stored(_star_round(edges))
        before, seen = seen, _fingerprint(edges)
        if seen == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # In a star forest each edge is (centre, leaf) with centre < leaf.
    centre_of = edges.select(F.col("b").alias(node), F.col("a").alias("component"))
    nodes = links.select(F.col("a").alias(node)).union(links.select("b")).where(F.col(node).isNotNull()).distinct()
    return nodes.join(centre_of.hint("merge"), node, "left").select(node, F.coalesce("component", node).alias("component"))
