"""Graph algorithms using iterative joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from vaultmart.storage.scratch import materialize, releasing_scratch

MAX_BROADCAST_NODES = 500_000
ITERATIONS_PER_PLAN = 5


@releasing_scratch
def connected_groups(
    nodes: DataFrame, memberships: DataFrame, node: str, via: str
) -> DataFrame:
    """Find the connected components of distinct ``nodes`` linked by shared ``via`` values.

    ``memberships`` maps nodes to these values. Returns each node with ``group``, the smallest
    node in its component, and ``group_size``. Nodes sharing a value are linked to the smallest
    of them rather than pairwise, so edges never outnumber memberships.
    """
    members = materialize(memberships.select(node, via).distinct())
    min_nodes = members.groupBy(via).agg(
        F.min(node).alias("low"), count("*").alias("members")
    )
    shared = materialize(min_nodes.filter(col("members") > 1))
    edges = component_stars(
        members.join(shared, via).select(col(node).alias("high"), "low")
    )

    labels = edges.select(col("high").alias(node), "low")
    sizes = edges.groupBy(col("low").alias("group")).agg(count("*").alias("others"))
    return (
        nodes.join(labels, node, "left")
        .select(node, coalesce("low", node).alias("group"))
        .join(materialize(sizes), "group", "left")
        .select(node, "group", (zeroifnull("others") + 1).alias("group_size"))
    )


@releasing_scratch
def component_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high``, ``low``) until each points to the smallest node in its component.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond". The iteration count is logarithmic in component size, even for a long chain.
    """
    edges = _clean_edges(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def weighted_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over undirected ``edges`` with columns ``first``, ``second`` and ``weight``.

    Returns ``node``, ``neighbours``, ``strength`` (the sum of its edge weights) and ``score``. If
    the node count is small enough, scores are broadcast to avoid shuffling the edges. Otherwise
    each iteration uses a shuffle join, where Spark splits partitions skewed by high-degree nodes.
    """
    directions = array(
        struct(col("first").alias("node"), col("second").alias("target")),
        struct(col("second").alias("node"), col("first").alias("target")),
    )
    directed_edges = materialize(edges).select(inline(directions), "weight")
    # Iterations join and group on numeric IDs, which is much cheaper than using node names.
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("number", monotonically_increasing_id())
    )
    targets = nodes.select("node", "number").toDF("target", "target_number")
    transitions = materialize(
        directed_edges.join(nodes, "node")
        .join(targets, "target")
        .select(
            "number", "target_number", (col("weight") / col("strength")).alias("share")
        )
        # Co-locate edges by target so each iteration shuffles about one partial sum per target.
        .hint("rebalance", "target_number")
        .sortWithinPartitions("target_number")
    )

    node_count = max(nodes.count(), 1)
    can_broadcast = node_count <= MAX_BROADCAST_NODES
    incoming_score = F.sum(col("score") * col("share"))
    new_score = ((1 - damping) / node_count + damping * incoming_score).alias("score")
    scores = nodes.select("number", lit(1 / node_count).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            broadcast(scores) if can_broadcast else scores, "number"
        )
        scores = contributions.groupBy(col("target_number").alias("number")).agg(
            new_score
        )
        if not can_broadcast or iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores, "number").drop("number")


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("high") != col("low")).distinct())


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = edges.join(_lowest_neighbours(edges), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _clean_edges(
        joined.select(new_high.alias("high"), col("lowest").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
