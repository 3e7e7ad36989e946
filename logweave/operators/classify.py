"""Text classification of users from their search keywords: multinomial Naive Bayes from grouped counts.

A user's words become counts of hashed buckets, so what is kept of a user is bounded, no matter how much they
search. Training counts buckets per label; scoring joins a user's buckets with those counts. All of it are
Spark aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def token_features(rows: DataFrame, keys: Sequence[str], text: str, buckets: int) -> DataFrame:
    """(keys..., features): lower-cased tokens of every text of each key, counted by hash bucket."""
    toks = rows.select(*keys, F.explode(F.split(F.lower(F.col(text)), " ", -1)).alias("t")).filter(F.col("t") != "")
    counts = toks.groupBy(*keys, F.pmod(F.xxhash64("t"), F.lit(buckets)).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.collect_list(F.struct("bucket", "n")).alias("features"))


def train_and_predict(train: DataFrame, score: DataFrame, label: str, buckets: int = 4096, smoothing: float = 0.1) -> DataFrame:
    """Learn labels from ``train`` (features, label) and add ``predicted_label`` and ``confidence``, its
    probability, to the rows of ``score``, which must differ in their other columns. Without training rows there are no predictions.

    Every bucket counts as seen ``smoothing`` times more with each label than it was.
    """
    users = {r[0]: r[1] for r in train.groupBy(label).agg(F.count("*")).orderBy(label).collect()}
    if not users:
        return score.drop("features").selectExpr("*", "'' as predicted_label", "0D as confidence").limit(0)
    # One column per label: l0, l1, ...
    seen = (train.select(label, F.explode("features").alias("f")).groupBy("f.bucket")
            .agg(*[F.sum(F.when(F.col(label) == name, F.col("f.n")).otherwise(0)).alias(f"l{i}") for i, name in enumerate(users)]))
    totals = seen.agg(*[F.coalesce(F.sum(f"l{i}"), F.lit(0)) for i in range(len(users))]).first()
    weights = [F.log((F.coalesce(f"l{i}", F.lit(0)) + smoothing) / (total + smoothing * buckets)) for i, total in enumerate(totals)]
    priors = [F.log(F.lit((n + smoothing) / (sum(users.values()) + smoothing * len(users)))) for n in users.values()]
    rest = [c for c in score.columns if c != "features"]
    scored = (score.select(F.struct(*rest).alias("row"), F.explode_outer("features").alias("f")).select("row", "f.bucket", "f.n")
              .join(seen, "bucket", "left").groupBy("row")
              .agg(F.array(*[prior + F.coalesce(F.sum(F.col("n") * w), F.lit(0.0)) for prior, w in zip(priors, weights)]).alias("scores")))
    best = F.array_max("scores")
    return (scored.select("row", "scores", best.alias("best"))
            .select("row.*", F.array(*map(F.lit, users))[F.array_position("scores", F.col("best")).cast("int") - 1].alias("predicted_label"),
                    (1 / F.aggregate(F.transform("scores", lambda s: F.exp(s - F.col("best"))), F.lit(0.0), lambda a, b: a + b)).alias("confidence")))
