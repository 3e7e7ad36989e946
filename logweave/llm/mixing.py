"""Mixing a corpus to target weights over a tree of groups, such as domain, language and source.

A budget of tokens runs down the tree by weight. A group that cannot fill its share leaves the
shortage to its siblings first, and only what they cannot take goes up to its parent's siblings. Each
leaf then takes a prefix of its documents in a seeded order, epoch after epoch. No leaf is sorted
in one task: token sums over slices of the hash range find the slice where the budget ends, and
only that slice is ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.words import word_array
from logweave.sources.tables import read_table

SLICES = 4096
MAX_EPOCHS = 2
#: Up to this many leaves and epochs, tables with a row for each are sent to every executor.
BROADCAST_LEAVES = 50_000


def fill(budget: float, nodes: Sequence[tuple[float, float]]) -> list[float]:
    """Split a budget over (weight, capacity) siblings by weight, passing on what does not fit."""
    shares, open_nodes = [0.0] * len(nodes), [i for i, (w, c) in enumerate(nodes) if w > 0 and c > 0]
    while open_nodes and budget > 0:
        total = sum(nodes[i][0] for i in open_nodes)
        full = [i for i in open_nodes if nodes[i][1] <= budget * nodes[i][0] / total]
        for i in full or open_nodes:
            shares[i] = nodes[i][1] if full else budget * nodes[i][0] / total
        if not full:
            break
        budget -= sum(nodes[i][1] for i in full)
        open_nodes = [i for i in open_nodes if i not in full]
    return shares


def leaf_budgets(tokens: dict[tuple, int], budget: float, weight: Callable[[tuple, int], float],
                 max_epochs: int) -> dict[tuple, int]:
    """Budgets of the leaves of a tree given as {path: tokens}. ``weight(path, tokens)`` gives any
    node's weight among its siblings."""
    below: dict[tuple, int] = {}
    for path, n in tokens.items():
        for depth in range(len(path) + 1):
            below[path[:depth]] = below.get(path[:depth], 0) + n
    children: dict[tuple, list[tuple]] = {}
    for path in below:
        if path:
            children.setdefault(path[:-1], []).append(path)
    out, stack = {}, [((), min(budget, below.get((), 0) * max_epochs))]
    while stack:
        node, share = stack.pop()
        if node not in children:
            if node in tokens:
                out[node] = round(share)
            continue
        paths = sorted(children[node], key=repr)
        shares = fill(share, [(weight(p, below[p]), below[p] * max_epochs) for p in paths])
        stack.extend(zip(paths, shares))
    return out


def mix_sources(documents: DataFrame, levels: dict[str, Column], tokens: Column, budget_share: float = 1.0,
                weight: Callable[[tuple, int], float] = lambda path, n: n ** 0.7,
                max_epochs: int = MAX_EPOCHS, seed: int = 42, broadcast_leaves: int = BROADCAST_LEAVES) -> DataFrame:
    """The chosen documents: (row, mix_epoch, mix_tokens), row a struct of all their columns.

    ``levels`` names the tree's groups from the root down; a null group is a group of its own. The budget
    is ``budget_share`` of all tokens. By default a group's weight grows with its tokens to the power
    of 0.7, which favours small groups. In every epoch a leaf uses its documents in another seeded
    order of doc_id and text, and a document comes back only in a later epoch. The prefix ends before the
    document that would pass the leaf's budget. Rows that are equal in doc_id and text stand or fall
    together; documents without tokens stay, once. The driver holds one number for each leaf. With more than
    ``broadcast_leaves`` leaves and epochs, joins with them are left to Spark.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            *[v.alias(n) for n, v in zip(names, levels.values())], tokens.cast("long").alias("mix_tokens"))
    order = lambda epoch: F.xxhash64(F.lit(seed), epoch, "row.doc_id", "row.text")
    sums = rows.groupBy(*names).agg(F.sum("mix_tokens").alias("n")).collect()
    total = {tuple(r)[:-1]: r.n or 0 for r in sums}
    budgets = leaf_budgets(total, sum(total.values()) * budget_share, weight, max_epochs)
    epochs = [(*path, epoch, min(total[path], n - epoch * total[path]))
              for path, n in budgets.items() for epoch in range(max_epochs)
              if epoch == 0 or n > epoch * total[path]]
    schema = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    plan = rows.sparkSession.createDataFrame(epochs, f"{schema}, mix_epoch int, budget long")
    # The plan, the cuts and the ends each have at most one row for a leaf and epoch.
    small = F.broadcast if len(epochs) <= broadcast_leaves else lambda leaves: leaves
    same_leaf = lambda a, b: [F.col(f"a.{n}").eqNullSafe(F.col(f"b.{n}")) for n in names]
    placed = (rows.alias("a").join(small(plan).alias("b"), same_leaf("a", "b"))
              .select("a.*", "b.mix_epoch", "b.budget").withColumn("place", order(F.col("mix_epoch"))))
    slice_of = F.shiftright("place", 64 - (SLICES - 1).bit_length())
    leaf = [*names, "mix_epoch"]
    running = Window.partitionBy(*leaf).orderBy("slice")
    cuts = (placed.groupBy(*leaf, "budget", slice_of.alias("slice")).agg(F.sum("mix_tokens").alias("n"))
            .withColumn("to", F.sum("n").over(running)).filter("to > budget")
            .groupBy(*leaf).agg(F.min("slice").alias("slice"), F.min(F.col("to") - F.col("n")).alias("before"),
                                F.first("budget").alias("budget")))
    # Within the slice where a budget ends, the first document over it and its place.
    at_cut = (placed.select(*leaf, "place", "mix_tokens", slice_of.alias("slice")).alias("a")
              .join(small(cuts).alias("b"), [*same_leaf("a", "b"), F.expr("a.mix_epoch = b.mix_epoch"),
                                             F.expr("a.slice = b.slice")])
              .groupBy(*[F.col(f"a.{n}").alias(n) for n in leaf], "a.place", "before", "budget")
              .agg(F.sum("mix_tokens").alias("n")))
    inside = Window.partitionBy(*leaf).orderBy("place")
    ends = (at_cut.withColumn("to", F.col("before") + F.sum("n").over(inside)).filter("to > budget")
            .groupBy(*leaf).agg(F.min("place").alias("end")))
    return (placed.alias("a")
            .join(small(ends).alias("b"), [*same_leaf("a", "b"), F.expr("a.mix_epoch = b.mix_epoch")], "left")
            .filter("b.end is null or a.place < b.end or (a.mix_tokens = 0 and a.mix_epoch = 0)")
            .select("row", "a.mix_epoch", "mix_tokens"))


def mix_corpus(documents: DataFrame, long_chars: int = 6000) -> DataFrame:
    """Mix documents of columns doc_id, text, lang and source to smoothed weights of length class,
    language and source. Texts of ``long_chars`` characters or more are a domain of their own."""
    words = F.size(word_array(F.col("text")))
    domain = F.when(F.length("text") >= long_chars, "long").otherwise("short")
    return mix_sources(documents, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, words)


def mixed_sources_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix to target weights takes, and in which epoch."""
    return mix_corpus(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "row.lang", "row.source", "mix_epoch", "mix_tokens")
