"""k-means segmentation with Spark ML, polished to a stable clustering.

Spark's KMeans (k-means|| initialisation, distributed Lloyd iterations) is run from several
seeds and the lowest-cost model kept. Lloyd iterations then continue in DataFrame form until no
point changes segment, so every point sits in the segment of its nearest centroid and every
centroid is the mean of its members. Only the k centroids (k x d numbers) are collected per
round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return F.sqrt(total)


def _assign(points: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> DataFrame:
    """Nearest centre (smallest index on ties) and the distance to it."""
    dists = [_distance(cols, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    seg = None
    for i, d in enumerate(dists):
        seg = F.when(d == best, F.lit(i)) if seg is None else seg.when(d == best, F.lit(i))
    return points.withColumn("segment", seg.cast("int")).withColumn("distance", best)


def kmeans_segments(points: DataFrame, id_col: str, cols: Sequence[str], k: int = 5,
                    seeds: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """(id, segment, distance) for every point, from the best of several k-means runs."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(points).cache()
    best_model, best_cost = None, None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="__features").fit(assembled)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best_model, best_cost = model, cost
    assembled.unpersist()
    centres = [list(map(float, c)) for c in best_model.clusterCenters()]
    assigned = _assign(points.select(id_col, *cols), cols, centres).checkpoint()
    moved = 1
    while moved:
        means = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        for row in means:
            centres[row["segment"]] = [float(row[c]) for c in cols]
        last = assigned.select(id_col, *cols, F.col("segment").alias("previous"))
        assigned = _assign(last, cols, centres).checkpoint()
        moved = assigned.filter("segment != previous").count()
    return assigned.select(id_col, "segment", "distance")
