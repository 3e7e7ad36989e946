"""What search keywords have to do with each other: shared searchers, recommendations and misspellings.

Keywords are compared in their normal form, so case, spacing and Unicode composition don't matter.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import normalized_keyword
from logweave.operators.graph import connected_components
from logweave.operators.ranking import rank_within_groups
from logweave.session import shared_dir
from logweave.sources.tables import read_table


def searched_keywords(search: DataFrame, test_account: DataFrame) -> DataFrame:
    """Each user's distinct keywords: (user_id, keyword). Test accounts, missing users and empty keywords are left out."""
    rows = search.select("user_id", "keyword").filter("user_id is not null and keyword is not null").distinct()
    excluded = test_account.select("user_id").filter("user_id is not null").distinct()
    return (rows.join(excluded, "user_id", "left_anti")
            .select("user_id", normalized_keyword(F.col("keyword")).alias("keyword")).filter("keyword <> ''").distinct())


def shared_searchers(searched: DataFrame, least: int = 3) -> DataFrame:
    """Every two keywords that ``least`` users or more have both searched: (a, b, shared, a_users, b_users), a < b.

    A pair with so many common users still has one after ``least - 1`` users are set aside from each keyword. So
    each keyword sets aside its busiest users, and a user pairs only keywords of which one has kept them. Someone who
    searches very many keywords is set aside nearly everywhere and gives few pairs. Users
    whom both keywords have set aside are added at the end.
    """
    shared_dir(searched.sparkSession)
    users = searched.groupBy("keyword").agg(F.count("*").alias("users")).filter(F.col("users") >= least)
    usable = searched.join(users.select(F.concat("keyword", F.lit("")).alias("keyword"), "users"), "keyword")
    busy = usable.groupBy("user_id").agg(F.count("*").alias("keywords"))
    usable = usable.join(busy.select(F.concat("user_id", F.lit("")).alias("user_id"), "keywords"), "user_id").checkpoint()
    busiest = Window.partitionBy("keyword").orderBy(F.desc("keywords"), "user_id")
    aside = (usable.withColumn("place", F.row_number().over(busiest)).filter(F.col("place") < least)
             .select("user_id", "keyword", F.lit(True).alias("aside")))
    marked = usable.join(aside, ["user_id", "keyword"], "left").select("user_id", "keyword", "users", F.coalesce("aside", F.lit(False)).alias("aside")).checkpoint()
    kept = marked.filter("not aside").select("user_id", F.col("keyword").alias("other"))
    pairs = (kept.join(marked, "user_id").filter("aside or keyword < other")
             .groupBy(F.least("keyword", "other").alias("a"), F.greatest("keyword", "other").alias("b")).agg(F.count("*").alias("n")))
    about = marked.groupBy("keyword").agg(F.first("users").alias("users"), F.collect_list(F.when(F.col("aside"), F.col("user_id"))).alias("aside"))
    for side in ("a", "b"):
        pairs = pairs.join(about.select(F.concat("keyword", F.lit("")).alias(side), F.col("users").alias(f"{side}_users"),
                                        F.col("aside").alias(f"{side}_aside")), side)
    shared = F.col("n") + F.size(F.array_intersect("a_aside", "b_aside"))
    return pairs.select("a", "b", shared.alias("shared"), "a_users", "b_users").filter(F.col("shared") >= least)


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair seen from either keyword: (keyword, related, shared, users, related_users)."""
    names = ["keyword", "related", "shared", "users", "related_users"]
    sides = [["a", "b", "shared", "a_users", "b_users"], ["b", "a", "shared", "b_users", "a_users"]]
    return pairs.select(F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(side, names)]) for side in sides])))


def related_keywords(searched: DataFrame, least: int = 3, top: int = 10) -> DataFrame:
    """Each keyword's ``top`` related ones by the share of common users among all who searched either:
    (keyword, rank, related, shared, similarity). Pairs with fewer than ``least`` common users are left out."""
    pairs = _both_ways(shared_searchers(searched, least)).withColumn(
        "similarity", F.col("shared") / (F.col("users") + F.col("related_users") - F.col("shared")))
    order = Window.partitionBy("keyword").orderBy(F.desc("similarity"), F.desc("shared"), "related")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("keyword", "rank", "related", "shared", "similarity"))


def related_keywords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return related_keywords(searched_keywords(read_table(spark, tables_dir, "search_log"),
                                              read_table(spark, tables_dir, "test_account")).checkpoint())


def _summed_shares(searched: DataFrame, nearest: DataFrame) -> DataFrame:
    """For each user the neighbours of their keywords that they have not searched, with the sum of the shares: (user_id, keyword, score).

    A keyword's neighbours travel to its users as one list, and equal lists follow one another, so they pack well. They
    are only spread and added up there. The keyword itself goes along without a share: whoever is sent it has searched it.
    """
    near = (nearest.groupBy(F.concat("keyword", F.lit("")).alias("keyword"))
            .agg(F.collect_list(F.struct(F.col("related").alias("keyword"), "share")).alias("near")))
    itself = F.array(F.struct("keyword", F.lit(None).cast("double").alias("share")))
    parts = searched.count() // 100_000 + searched.sparkSession.sparkContext.defaultParallelism
    return (searched.join(near.hint("merge"), "keyword").select("user_id", F.concat("near", itself).alias("near"))
            .repartition(parts, "user_id").select("user_id", F.inline("near")).groupBy("user_id", "keyword")
            .agg(F.round(F.sum("share"), 9).alias("score"), F.bool_or(F.col("share").isNull()).alias("known"))
            .filter("not known").drop("known"))


def recommended_keywords(searched: DataFrame, top: int = 10, neighbours: int = 30, least: int = 3) -> DataFrame:
    """``top`` keywords for every user that they have not searched: (user_id, rank, keyword, score).

    A user's keyword speaks for the ``neighbours`` most often searched together with it, each with the share of its
    users who searched that one too. Scores add up over the user's keywords. Who gets too few this way is given
    the keywords with the most users, scored 0. ``searched`` is read several times, so store or checkpoint it first.
    """
    # Five imaginary users temper the shares of keywords that few have searched.
    pairs = _both_ways(shared_searchers(searched, least)).withColumn("share", F.col("shared") / (F.col("users") + 5))
    nearest = Window.partitionBy("keyword").orderBy(F.desc("share"), "related")
    pairs = pairs.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= neighbours)
    scored = _summed_shares(searched, pairs)
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "popularity", "keyword")
    scored = (scored.withColumn("popularity", F.lit(0).cast("long")).withColumn("rank", F.row_number().over(best))
              .filter(F.col("rank") <= top).checkpoint())
    popular = rank_within_groups(searched.groupBy("keyword").agg(F.count("*").alias("n"), F.lit(0).alias("all")), ["all"],
                                 [F.desc("n"), F.col("keyword")], "popularity").select("keyword", "popularity")
    # Of the first top + n popular keywords, a user with n keywords has at least ``top`` to choose from.
    short = (searched.groupBy("user_id").agg(F.count("*").alias("n"))
             .join(scored.filter(F.col("rank") == top).select("user_id"), "user_id", "left_anti")
             .select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + top)).alias("popularity")))
    filled = (short.join(popular, "popularity").join(searched, ["user_id", "keyword"], "left_anti")
              .join(scored.select("user_id", "keyword"), ["user_id", "keyword"], "left_anti").withColumn("score", F.lit(0.0)))
    return (scored.drop("rank").unionByName(filled).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("user_id", "rank", "keyword", "score"))


def search_recommendations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return recommended_keywords(searched_keywords(read_table(spark, tables_dir, "search_log"),
                                                  read_table(spark, tables_dir, "test_account")).checkpoint())


_PRIME = (1 << 127) - 1
_BASE = random.Random("keywords").randrange(1 << 126, _PRIME)


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every keyword's own hash (place -1) and its hash without each character that is not a digit. Hashes are
    polynomials, so one character less costs no new pass over the keyword."""
    def add(total: int, char: str) -> int:
        return (total * _BASE + ord(char) + 1) % _PRIME

    for batch in batches:
        for keyword in batch.column(0).to_pylist():
            before = list(accumulate(keyword, add, initial=0))
            places, hashes, after, power = [-1], [before[-1]], 0, 1
            for at in range(len(keyword) - 1, -1, -1):
                if keyword[at] not in "0123456789":
                    places.append(at)
                    hashes.append((before[at] * power + after) % _PRIME)
                after, power = (after + (ord(keyword[at]) + 1) * power) % _PRIME, power * _BASE % _PRIME
            yield pa.RecordBatch.from_arrays([pa.array([keyword] * len(places), pa.string()), pa.array(places, pa.int32()),
                                              pa.array([h.to_bytes(16) for h in hashes], pa.binary())], ["keyword", "place", "rest"])


def _first_neighbours(rests: DataFrame) -> DataFrame:
    """Each word's first neighbour, if that comes before the word itself: (word, first).

    These joins merge sorted rows. There is a rest for every character of every keyword, so broadcasts would weigh on the
    driver's memory.
    """
    first = rests.groupBy("rest", "place").agg(F.min("word").alias("first"))
    replaced = rests.filter("place >= 0").join(first.select(F.col("rest").alias("r"), F.expr("place + 0").alias("p"), "first").hint("merge"),
                                               F.expr("rest = r and place = p")).select("word", "first")
    whole = rests.filter("place = -1").select("rest", F.col("word").alias("shorter"))
    longer = first.filter("place >= 0").groupBy("rest").agg(F.min("first").alias("first"))
    inserted = whole.join(longer.hint("merge"), "rest").select(F.col("shorter").alias("word"), "first")
    deleted = rests.filter("place >= 0").join(whole.hint("merge"), "rest").select("word", F.col("shorter").alias("first"))
    return (replaced.unionByName(inserted).unionByName(deleted).filter("first < word")
            .groupBy("word").agg(F.min("first").alias("first")))


def keyword_spelling_groups(search: DataFrame) -> DataFrame:
    """Keywords led to a more common spelling that is one typing error away: (keyword, searches, correction, group_keyword).

    An error is one character too many, too few or wrong; digits don't count, as they tell episodes apart. The
    correction is the most searched neighbour (ties to the smaller keyword) if that comes before the keyword itself.
    group_keyword is where corrections end.

    Two keywords are neighbours if they are equal once a character is taken from one or, at the same place, from
    both. So keywords meet under what remains of them, where only the most searched one matters, and no pairs are listed.
    """
    shared_dir(search.sparkSession)
    raw = search.filter("keyword is not null").groupBy("keyword").agg(F.count("*").alias("n"))
    counted = (raw.select(normalized_keyword(F.col("keyword")).alias("keyword"), "n").filter("keyword <> ''")
               .groupBy("keyword").agg(F.sum("n").alias("searches")).checkpoint())
    rests = (counted.select("keyword").mapInArrow(_deletions, "keyword string, place int, rest binary")
             .join(counted.hint("merge"), "keyword").select("place", "rest", F.struct((-F.col("searches")).alias("o"), "keyword").alias("word")).checkpoint())
    corrected = _first_neighbours(rests).checkpoint()
    # Corrections always lead to earlier keywords, so each group ends at its first one. Its order is written into the name.
    name = "concat(lpad(9223372036854775807 + {0}.o, 19, '0'), {0}.keyword)"
    groups = connected_components(corrected.selectExpr(f"{name.format('word')} as a", f"{name.format('first')} as b"), "a", "b")
    groups = groups.select(F.expr("substring(node, 20)").alias("keyword"), F.expr("substring(component, 20)").alias("group_keyword"))
    return (counted.join(corrected.select("word.keyword", F.col("first.keyword").alias("correction")).hint("merge"), "keyword", "left")
            .join(groups.hint("merge"), "keyword", "left")
            .select("keyword", "searches", "correction", F.coalesce("group_keyword", "keyword").alias("group_keyword")))


def keyword_spelling_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_spelling_groups(read_table(spark, tables_dir, "search_log"))
