"""Jobs over nested public activity events (actor, repo and payload.issue structs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.aggregates import count_distinct_with_null
from logweave.operators.relational import add_struct_field, filter_shorter_than, project_nested
from logweave.session import shared_dir
from logweave.sources.tables import read_table

FLAT_PATHS = {
    "id": "id", "type": "type", "login": "actor.login", "repo_name": "repo.name", "title": "payload.issue.title",
    "state": "payload.issue.state", "issue_created_at": "payload.issue.created_at", "actor_id": "actor.id",
}


def activity_nested_projection(events: DataFrame) -> DataFrame:
    return project_nested(events, FLAT_PATHS)


def activity_nested_projection_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_nested_projection(read_table(spark, tables_dir, "activity_event"))


def activity_add_actor_field(events: DataFrame, value: str = "tagged") -> DataFrame:
    """Add ``tag`` inside the actor struct; a NULL actor stays NULL."""
    return add_struct_field(events.select("id", "actor"), "actor", "tag", F.lit(value))


def activity_add_actor_field_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_add_actor_field(read_table(spark, tables_dir, "activity_event"))


def activity_issue_state_count(events: DataFrame) -> DataFrame:
    return count_distinct_with_null(events, F.col("payload.issue.state"), "count")


def activity_issue_state_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_issue_state_count(read_table(spark, tables_dir, "activity_event"))


def activity_distinct_states(events: DataFrame) -> DataFrame:
    return events.select(F.col("payload.issue.state").alias("state")).distinct()


def activity_distinct_states_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_distinct_states(read_table(spark, tables_dir, "activity_event"))


def activity_first_event_per_type(events: DataFrame) -> DataFrame:
    """The earliest event of each type (by parsed created_at, then id length, then id).

    An aggregate of ``min(struct(...))``: each task reduces its rows to one candidate per type
    before the shuffle, so a very common type never lands whole in one task.
    """
    when = F.try_to_timestamp(F.col("created_at"))
    best = F.min(F.struct(when.alias("t"), F.col("created_at").alias("c"), F.length("id").alias("n"),
                          F.col("id").alias("id"), F.col("actor.login").alias("login")))
    return (events.groupBy("type").agg(best.alias("__b"))
            .select("type", F.col("__b.id").alias("id"), F.col("__b.c").alias("created_at"),
                    F.col("__b.login").alias("login")))


def activity_first_event_per_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_first_event_per_type(read_table(spark, tables_dir, "activity_event"))


def activity_short_ids(events: DataFrame, length: int = 11) -> DataFrame:
    return filter_shorter_than(events.select("id"), "id", length)


def activity_short_ids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_short_ids(read_table(spark, tables_dir, "activity_event"))


def activity_top_repos(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` repositories with most events (ties by repo id), with distinct actors."""
    per = events.groupBy(F.col("repo.id").alias("repo_id")).agg(
        F.min("repo.name").alias("repo_name"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor.id").alias("actors"))
    top = per.orderBy(F.col("events").desc(), F.col("repo_id").asc_nulls_last()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("repo_id").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "repo_id", "repo_name", "events", "actors")


def activity_top_repos_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_top_repos(read_table(spark, tables_dir, "activity_event"))


def activity_dedupe(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["id"])


def activity_dedupe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_dedupe(read_table(spark, tables_dir, "activity_event"))


def repository_influence(events: DataFrame, follow: float = 0.85, precision: float = 1e-5, steps_per_pass: int = 4) -> DataFrame:
    """How readily people lead from other repositories to each one: (repo_id, repo_name, events, influence).

    A step goes from a repository to one of its people, all equally likely, and on to the repository of one of
    that person's events. Influence is the share of visits in the long run, if every move is such a step with
    probability ``follow`` and a jump to any repository otherwise. The ranks are stepped on until no value changes by more than
    ``precision`` of itself. Repeated events count once; those without an actor or repository don't count.
    """
    shared_dir(events.sparkSession)
    known = (events.select("id", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("name"))
             .filter("actor_id is not null and repo_id is not null").dropDuplicates(["id"]))
    pairs = known.groupBy("repo_id", "actor_id").agg(F.count("*").alias("n"), F.min("name").alias("name")).checkpoint()
    repos = pairs.groupBy("repo_id").agg(F.min("name").alias("repo_name"), F.sum("n").alias("events"), F.count("*").alias("actors")).checkpoint()
    actors = pairs.groupBy("actor_id").agg(F.sum("n").alias("total"))
    # What a visit to a repository hands to each of its people, and they to each of theirs.
    links = (pairs.join(repos.select("repo_id", "actors"), "repo_id").join(actors, "actor_id")
             .select("repo_id", "actor_id", (1 / F.col("actors")).alias("to_actor"), (F.col("n") / F.col("total")).alias("to_repo")).checkpoint())
    n = max(1, repos.count())
    ranks, change = repos.select("repo_id", F.lit(1 / n).alias("influence")), 1.0
    while change > precision:
        before = ranks
        for _ in range(steps_per_pass):
            people = links.join(ranks, "repo_id").groupBy("actor_id").agg(F.sum(F.col("influence") * F.col("to_actor")).alias("visits"))
            ranks = (links.join(people, "actor_id").groupBy("repo_id")
                     .agg(((1 - follow) / n + follow * F.sum(F.col("visits") * F.col("to_repo"))).alias("influence")))
        ranks = ranks.checkpoint()
        moved = ranks.join(before.withColumnRenamed("influence", "was"), "repo_id")
        change = moved.agg(F.max(F.abs(F.col("influence") / F.col("was") - 1))).first()[0] or 0.0
    return repos.join(ranks, "repo_id").select("repo_id", "repo_name", "events", "influence")


def repository_influence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_influence(read_table(spark, tables_dir, "activity_event"))
