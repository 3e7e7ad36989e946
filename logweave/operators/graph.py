"""Connected components of large graphs as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import shared_dir


def _least_neighbour(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with the smallest node among its ``node``'s neighbours and the node itself.

    The minimum comes back under a computed key, so that the join shuffles both sides anew and
    adaptive execution can split the links of a node that has very many. Sorted sides are merged:
    small minima would be broadcast anew in each round, and all of that lies in the driver's memory.
    """
    least = (links.groupBy(node).agg(F.min(other).alias("m"))
             .select(F.concat(F.col(node).cast("string"), F.lit("")).cast(links.schema[node].dataType).alias(node),
                     F.least(node, "m").alias("least")))
    return links.join(least.hint("merge"), node)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The connected component of every node of an undirected graph: (node, component), the
    component named by its smallest node. Links with a NULL end and links to oneself count for
    nothing, repeated links for one.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then itself and its smaller neighbours to the smallest. Each component ends as a
    star around its smallest node after a number of rounds that grows with the logarithm of the
    graph. The links of each round are checkpointed.
    """
    shared_dir(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct().checkpoint())
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if state == seen:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both, "u", "v").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _least_neighbour(large.distinct(), "u", "v")
        links = (small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(small.select("u", F.col("least").alias("v"))).filter("u > v").distinct().checkpoint())


def components_by_shared_key(pairs: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node of its connected component, where two nodes are
    linked when they share a key (directly or through other nodes): (node, component).

    Each node of a key is linked with the key's smallest node only, so a key shared by very many
    nodes gives as many links and no pairs. Nodes without a key are components of their own.
    """
    links = pairs.select(F.col(node).alias("n"), F.col(key).alias("k")).filter(F.col("n").isNotNull())
    keyed = links.filter(F.col("k").isNotNull()).distinct()
    least = keyed.groupBy("k").agg(F.min("n").alias("m"))
    components = connected_components(keyed.join(least, "k"), "n", "m")
    return (links.select("n").distinct().join(components, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
