"""Graph algorithms over edge DataFrames, written as iterated joins and aggregations.

Every round is one or two shuffles over the edge list and one small action (a count or
a sum) that decides whether to go on; no vertex or edge list is ever collected. Rounds
materialize through a reliable checkpoint in the shared checkpoint folder, so the plan
of round ``k`` never carries the lineage of all earlier rounds and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.workspace import cut_lineage

DAMPING = 0.85
PAGERANK_TOL = 1e-10
#: Rounds after which an iteration counts as stuck and fails instead of returning a
#: half-finished result.
STUCK_AFTER = 1000


def _undirected(edges: DataFrame) -> DataFrame:
    """``u, v`` in both orientations, without self loops or repeats."""
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    j = smaller.join(m, "u")
    out = j.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component_id``: the least node id of each undirected connected component.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected Components
    in MapReduce and Beyond", SoCC 2014) until the edge list stops changing, which takes
    O(log^2 n) rounds; each round is a handful of shuffles over the edge list only.
    ``nodes`` has ``id``; ``edges`` has ``a, b``. Isolated nodes are their own component.
    """
    current = cut_lineage(
        edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    for _ in range(STUCK_AFTER):
        nxt = cut_lineage(_small_star(_large_star(current)))
        changed = nxt.join(current, ["a", "b"], "left_anti").limit(1).count() + current.join(
            nxt, ["a", "b"], "left_anti"
        ).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not settle")
    label = current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("_m"))
    return (
        nodes.select("id")
        .distinct()
        .join(label, "id", "left")
        .select("id", F.least(F.col("id"), F.coalesce(F.col("_m"), F.col("id"))).alias("component_id"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = PAGERANK_TOL,
) -> DataFrame:
    """``id, pagerank`` over weighted directed edges ``a, b, w`` (self loops kept).

    Power iteration of r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/out(a) + D/N), where D is
    the rank held by nodes without out-weight; ranks sum to 1. Stops when the L1 change
    falls below ``tol``. The dangling mass and the change are two sums computed in the
    same action each round.

    Edges are written once, those to the same node together. A round then adds up nearly all
    that a node gets in the task that reads its edges, and shuffles about one row per node.
    """
    spark = edges.sparkSession
    w = cut_lineage(edges.groupBy("a", "b").agg(F.sum("w").alias("w")).repartition("b"))
    ends = w.select(F.col("a").alias("id"), "w", F.col("a").isNull().alias("dangling")).unionByName(
        w.select(F.col("b").alias("id"), F.lit(None).cast(w.schema["w"].dataType).alias("w"), F.lit(True).alias("dangling"))
    )
    nodes = cut_lineage(ends.groupBy("id").agg(F.sum("w").alias("out"), F.bool_and("dangling").alias("dangling")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, pagerank double")
    ranks = nodes.withColumn("r", F.lit(1.0 / n))
    dangling_mass = ranks.where("dangling").agg(F.sum("r")).first()[0] or 0.0
    for _ in range(STUCK_AFTER):
        contrib = w.join(ranks.select(F.col("id").alias("a"), (F.col("r") / F.col("out")).alias("part")), "a").groupBy(
            F.col("b").alias("id")
        ).agg(F.sum(F.col("part") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib, "id", "left").select(
            "id",
            "out",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("r"),
            F.col("r").alias("_old"),
        )
        # Each round reads the previous ranks twice (contributions and the carried
        # columns), so its plan must start from written files or it would double in
        # size every round.
        new = cut_lineage(new)
        stats = new.agg(
            F.sum(F.abs(F.col("r") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(F.lit(0.0))).alias("dm"),
        ).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dm"] or 0.0
        if (stats["delta"] or 0.0) < tol:
            break
    else:
        raise RuntimeError("PageRank did not reach its tolerance")
    return ranks.select("id", F.col("r").alias("pagerank"))


def label_propagation(edges: DataFrame) -> DataFrame:
    """``id, label`` communities by weighted label propagation (Raghavan et al., 2007).

    Edges ``a, b, w`` are taken undirected with summed weights. Every node starts with
    its own id and wants the label with the largest total weight among its neighbours, ties
    to the smallest label, keeping its label when it is among the best. In each round a
    different half of the nodes, picked by a hash, takes what it wants, so that neighbours
    don't swap labels for ever. Stops when no node wants another label."""
    und = edges.select("a", "b", "w").where(F.col("a") != F.col("b"))
    und = und.unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    adj = cut_lineage(und.groupBy("a", "b").agg(F.sum("w").alias("w")))
    labels = cut_lineage(
        adj.select(F.col("a").alias("id")).distinct().select("id", F.col("id").alias("label"))
    )
    for turn in range(STUCK_AFTER):
        votes = (
            adj.join(labels.select(F.col("id").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a", "nl")
            .agg(F.sum("w").alias("score"))
        )
        best_score = votes.groupBy("a").agg(F.max("score").alias("top"))
        best = votes.join(best_score, "a").where(F.col("score") == F.col("top"))
        mine = labels.select(F.col("id").alias("a"), F.col("label").alias("own"))
        choice = best.join(mine, "a").groupBy("a", "own").agg(
            F.max((F.col("nl") == F.col("own")).cast("int")).alias("keep"), F.min("nl").alias("low")
        )
        may_move = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0
        wants = F.col("keep") == 0
        new = cut_lineage(
            choice.select(
                F.col("a").alias("id"),
                F.when(wants & may_move, F.col("low")).otherwise(F.col("own")).alias("label"),
                wants.alias("_wants"),
            )
        )
        settled = new.where("_wants").isEmpty()
        labels = new.drop("_wants")
        if settled:
            break
    else:
        raise RuntimeError("label propagation did not settle")
    return labels
