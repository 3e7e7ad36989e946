"""Search-log jobs: top keywords per user and period, interest shifts between two periods,
keyword popularity, audits and label resolution.

Periods are inclusive ``log_day`` ranges (parameters), so one scan of the search table serves
both periods and the period becomes a grouping column. Per-user work is grouped by user first
(with partial aggregation), and later steps reuse that partitioning instead of re-shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.categories import change_flag, transition_label
from logweave.functions.text import normalized_keyword, simple_lower, split_on_space
from logweave.operators.aggregates import top_value_per_key
from logweave.operators.joins import anti_join_null_safe
from logweave.operators.ranking import rank_within_groups
from logweave.sources.tables import read_table

# The two comparison periods, inclusive yyyyMMdd log_day ranges: June 1-14 and July 1-14.
DEFAULT_PERIODS: dict[int, tuple[str, str]] = {1: ("20220601", "20220614"), 2: ("20220701", "20220714")}


def period_of(log_day: Column, periods: dict[int, tuple[str, str]] = DEFAULT_PERIODS) -> Column:
    """Period number of a ``yyyyMMdd`` day, NULL outside every period."""
    expr = None
    for number, (lo, hi) in sorted(periods.items()):
        cond = log_day.between(lo, hi)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def with_period(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Rows of the periods only, with an INT ``period`` column. The range filter is written on
    ``log_day`` itself so it reaches the Parquet scan."""
    cond = None
    for lo, hi in periods.values():
        c = F.col("log_day").between(lo, hi)
        cond = c if cond is None else cond | c
    return search.filter(cond).withColumn("period", period_of(F.col("log_day"), periods).cast("int"))


def keyword_counts(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Searches per (period, user_id, keyword), NULL users and keywords dropped."""
    rows = with_period(search.filter(F.col("user_id").isNotNull() & F.col("keyword").isNotNull()), periods)
    return rows.groupBy("user_id", "period", "keyword").agg(F.count(F.lit(1)).alias("search_count"))


def top_keyword_per_user_period(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Each user's most searched keyword in each period; ties to the smallest keyword."""
    tops = top_value_per_key(keyword_counts(search, periods), ["period", "user_id"], "keyword", "search_count")
    return tops.select("period", "user_id", "keyword", "search_count")


def top_keyword_per_user_period_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_keyword_per_user_period(read_table(spark, tables_dir, "search_log"))


def resolved_labels(user_label: DataFrame) -> DataFrame:
    """One label per (period, user_id): lowest priority number, then smallest label; user ids
    are taken exactly as stored. ``candidates`` counts the distinct labels."""
    best = F.min(F.struct(F.col("priority").alias("p"), F.col("label").alias("l")))
    return (user_label.groupBy("period", "user_id")
            .agg(best.alias("__b"), F.count_distinct("label").alias("candidates"))
            .select("period", "user_id", F.col("__b.l").alias("label"), "candidates"))


def resolved_user_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_labels(read_table(spark, tables_dir, "user_label"))


def user_label_conflicts(user_label: DataFrame) -> DataFrame:
    """Ids with several labels in one period, or with stray white space around them."""
    per = user_label.groupBy("period", "user_id").agg(F.count_distinct("label").alias("labels"))
    multiple = F.col("labels") >= 2
    spaced = F.col("user_id") != F.regexp_replace(F.col("user_id"), r"^(?U)\s+|(?U)\s+$", "")
    issue = (F.when(multiple & spaced, F.lit("both")).when(multiple, F.lit("multiple_labels"))
             .when(spaced, F.lit("whitespace")))
    return per.select("period", "user_id", issue.alias("issue"), "labels").filter(F.col("issue").isNotNull())


def user_label_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_label_conflicts(read_table(spark, tables_dir, "user_label"))


def search_interest_shift(search: DataFrame, test_account: DataFrame, user_label: DataFrame,
                          periods=DEFAULT_PERIODS) -> DataFrame:
    """Per user who searched in both periods (test accounts excluded): top keyword, resolved
    label, change flag and transition label for period 1 (t6) and period 2 (t7)."""
    return interest_shift_of_counts(keyword_counts(search, periods), test_account, user_label)


def interest_shift_of_counts(counts: DataFrame, test_account: DataFrame, user_label: DataFrame) -> DataFrame:
    """The interest shift from searches already counted per (user_id, period, keyword)."""
    # One aggregate per side, keyed by user: each period's best (count desc, keyword asc) and
    # each period's best (priority, label) are min(struct) aggregates with a partial step, so
    # the counted rows are shuffled once, by user, and the join is co-partitioned.
    def best(period: int, order: Column, value: Column) -> Column:
        return F.min(F.when(F.col("period") == period, F.struct(order.alias("o"), value.alias("v"))))

    neg = -F.col("search_count")
    both = (counts.groupBy("user_id")
            .agg(best(1, neg, F.col("keyword")).alias("b1"), best(2, neg, F.col("keyword")).alias("b2"))
            .filter(F.col("b1").isNotNull() & F.col("b2").isNotNull())
            .select("user_id", F.col("b1.v").alias("key_word_t6"), F.col("b2.v").alias("key_word_t7")))
    excluded = test_account.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    both = both.join(excluded, "user_id", "left_anti")
    rank = F.struct(F.col("priority"), F.col("label"))
    labels = (user_label.groupBy("user_id")
              .agg(best(1, rank, F.col("label")).alias("l1"), best(2, rank, F.col("label")).alias("l2"))
              .select("user_id", F.col("l1.v").alias("category_t6"), F.col("l2.v").alias("category_t7")))
    out = both.join(labels, "user_id", "left")
    return out.select("user_id", "key_word_t6", "key_word_t7", "category_t6", "category_t7",
                      change_flag(F.col("category_t6"), F.col("category_t7")).alias("trending_type"),
                      transition_label(F.col("category_t6"), F.col("category_t7")).alias("previous"))


def search_interest_shift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_interest_shift(read_table(spark, tables_dir, "search_log"),
                                 read_table(spark, tables_dir, "test_account"),
                                 read_table(spark, tables_dir, "user_label"))


def search_shift_preview(shift: DataFrame, n: int = 99) -> DataFrame:
    """The first ``n`` rows ordered by user_id, numbered from 1 (a top-k: each task keeps at
    most ``n`` rows before the final merge)."""
    first = shift.orderBy("user_id").limit(n)
    return first.select(F.row_number().over(Window.orderBy("user_id")).cast("int").alias("position"),
                        *shift.columns)


def search_shift_preview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_shift_preview(search_interest_shift_from_tables(spark, tables_dir))


def interest_transition_matrix(shift: DataFrame) -> DataFrame:
    """Users per (period-one label, period-two label) pair, NULL a value on either side."""
    # The window holds one row per pair of labels.
    total = F.sum("users").over(Window.partitionBy())
    return (shift.groupBy("category_t6", "category_t7").agg(F.count(F.lit(1)).alias("users"))
            .select("category_t6", "category_t7", "users", (F.col("users") / total).alias("share")))


def interest_transition_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest_transition_matrix(search_interest_shift_from_tables(spark, tables_dir))


def trending_keywords(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Keyword popularity per period over all rows (NULL keyword is one keyword), with a
    distinct rank: count descending, keyword ascending, NULL last among ties."""
    counts = (with_period(search, periods).groupBy("period", "keyword")
              .agg(F.count(F.lit(1)).alias("search_count")))
    return rank_within_groups(counts, ["period"],
                              [F.col("search_count").desc(), F.col("keyword").asc_nulls_last()])


def trending_keywords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_keywords(read_table(spark, tables_dir, "search_log"))


def users_in_both_periods(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Distinct non-NULL users with at least one row in each period."""
    per = with_period(search.filter(F.col("user_id").isNotNull()), periods)
    return (per.groupBy("user_id").agg(F.count_distinct("period").alias("__n"))
            .filter(F.col("__n") == len(periods)).select("user_id"))


def users_in_both_periods_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_in_both_periods(read_table(spark, tables_dir, "search_log"))


def period_one_only_searches(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Period-one rows whose user_id never occurs in period two (NULL matching NULL),
    repeated rows kept."""
    (lo1, hi1), (lo2, hi2) = periods[1], periods[2]
    one = search.filter(F.col("log_day").between(lo1, hi1))
    two = search.filter(F.col("log_day").between(lo2, hi2)).select("user_id")
    return anti_join_null_safe(one, two, ["user_id"]).select(*search.columns)


def period_one_only_searches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_one_only_searches(read_table(spark, tables_dir, "search_log"))


def keyword_token_counts(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Lower-cased space-separated tokens per period: occurrences and rows containing each."""
    rows = with_period(search.filter(F.col("keyword").isNotNull()), periods)
    toks = rows.select("period", F.array_remove(split_on_space(simple_lower(F.col("keyword"))), "").alias("t"))
    # A row counts as a search for a token at the token's first place in it.
    first = F.array_position("t", F.col("token")) == F.col("at") + 1
    return (toks.select("period", "t", F.posexplode("t").alias("at", "token"))
            .select("period", "token", first.alias("first")).groupBy("period", "token")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("searches")))


def keyword_token_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_token_counts(read_table(spark, tables_dir, "search_log"))


def remove_stopwords(search: DataFrame, stop_words: list[str]) -> DataFrame:
    """Tokens of each keyword, lower-cased, minus the stop words (used exactly as given), with
    each token's 0-based position before removal. The stop list travels in the plan as a
    literal set, so every task has it without a join."""
    rows = search.filter(F.col("keyword").isNotNull())
    toks = rows.select("event_id", F.posexplode(split_on_space(F.col("keyword"))).alias("position", "token"))
    toks = toks.select("event_id", F.col("position").cast("int"), simple_lower(F.col("token")).alias("token"))
    if stop_words:
        toks = toks.filter(~F.col("token").isin(list(stop_words)))
    return toks


# Vietnamese and English function words that say nothing about what a search is for.
DEFAULT_STOP_WORDS = ["va", "cua", "la", "thi", "nhung", "cac", "the", "of", "and"]


def remove_stopwords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_stopwords(read_table(spark, tables_dir, "search_log"), DEFAULT_STOP_WORDS)


# datetime text the search log should carry: date, time and an optional 1-6 digit fraction
SEARCH_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def search_time_audit(search: DataFrame) -> DataFrame:
    """Per log_day: rows, NULL times, unparsable times, and parsed times before or after
    the day."""
    text = F.col("datetime")
    parsed = F.when(text.rlike(SEARCH_TIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")))
    day = F.to_date(F.col("log_day"), "yyyyMMdd")
    rows = search.select("log_day", text.alias("t"), F.to_date(parsed).alias("d"), day.alias("day"))
    return rows.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t").isNull()).alias("missing"),
        F.count_if(F.col("t").isNotNull() & F.col("d").isNull()).alias("unparsable"),
        F.count_if(F.col("d") < F.col("day")).alias("late"),
        F.count_if(F.col("d") > F.col("day")).alias("early"))


def search_time_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_time_audit(read_table(spark, tables_dir, "search_log"))


def search_daily_active_users(search: DataFrame, test_account: DataFrame) -> DataFrame:
    """Per day: distinct users, searches and distinct keywords, test accounts excluded."""
    excluded = test_account.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    rows = (search.filter(F.col("user_id").isNotNull())
            .join(excluded, "user_id", "left_anti"))
    return rows.groupBy("log_day").agg(F.count_distinct("user_id").alias("users"),
                                       F.count(F.lit(1)).alias("searches"),
                                       F.count_distinct("keyword").alias("keywords"))


def search_daily_active_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_daily_active_users(read_table(spark, tables_dir, "search_log"),
                                     read_table(spark, tables_dir, "test_account"))


def keyword_period_shift(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Per keyword: rows in each period, the change and the ratio, from one aggregate."""
    rows = with_period(search.filter(F.col("keyword").isNotNull()), periods)
    per = rows.groupBy("keyword").agg(F.count_if(F.col("period") == 1).alias("count_t6"),
                                      F.count_if(F.col("period") == 2).alias("count_t7"))
    return per.select("keyword", "count_t6", "count_t7",
                      (F.col("count_t7") - F.col("count_t6")).alias("change"),
                      F.when(F.col("count_t6") > 0, F.col("count_t7") / F.col("count_t6")).alias("ratio"))


def keyword_period_shift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_period_shift(read_table(spark, tables_dir, "search_log"))


def user_id_alias_report(search: DataFrame) -> DataFrame:
    """Digit-only user ids that equal another id once leading zeros are removed."""
    per_id = (search.filter(F.col("user_id").rlike(r"^[0-9]+\z"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("__rows")))
    stripped = F.regexp_replace(F.col("user_id"), "^0+", "")
    canonical = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    return (per_id.groupBy(canonical.alias("canonical"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("__rows").alias("rows"))
            .filter(F.col("variants") >= 2))


def user_id_alias_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_id_alias_report(read_table(spark, tables_dir, "search_log"))


def keyword_normalized_counts(search: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Popularity per period of keyword normal forms (case, spacing and Unicode composition
    folded), with the number of raw variants behind each."""
    rows = with_period(search.filter(F.col("keyword").isNotNull()), periods)
    # normalise each distinct raw keyword once, not every row
    raw = rows.groupBy("period", "keyword").agg(F.count(F.lit(1)).alias("__n"))
    normed = raw.withColumn("keyword_norm", normalized_keyword(F.col("keyword"))).filter(F.col("keyword_norm") != "")
    return normed.groupBy("period", "keyword_norm").agg(F.sum("__n").alias("searches"),
                                                        F.count(F.lit(1)).alias("variants"))


def keyword_normalized_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_normalized_counts(read_table(spark, tables_dir, "search_log"))


def search_log_compaction(search: DataFrame) -> DataFrame:
    """One row per event id, columns unchanged."""
    return search.dropDuplicates(["event_id"])


def compact_search_log(search: DataFrame, path: str) -> None:
    """Write the deduplicated rows partitioned by log_day, replacing only the days present, so
    compacting days again leaves the same table."""
    from logweave.sources.tables import overwrite_partitions
    overwrite_partitions(search_log_compaction(search), path, ["log_day"])


def search_log_compaction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logweave.session import output_dir
    path = output_dir(spark, "search_log_compacted", tables_dir)
    search = read_table(spark, tables_dir, "search_log")
    compact_search_log(search, path)
    return spark.read.schema(search.schema).parquet(path).select(*search.columns)


def approx_daily_searchers(search: DataFrame) -> DataFrame:
    """Approximate distinct searching users per log_day (theta sketch; exact for small days)."""
    from logweave.operators.sketches import approx_distinct
    return search.groupBy("log_day").agg(approx_distinct(F.col("user_id")).alias("users_approx"))


def approx_daily_searchers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_searchers(read_table(spark, tables_dir, "search_log"))


def keyword_heavy_hitters(search: DataFrame, min_share: float = 0.005, periods=DEFAULT_PERIODS) -> DataFrame:
    """Keywords holding at least ``min_share`` of their period's searches with a keyword, with exact counts from one pass."""
    rows = with_period(search.filter(F.col("keyword").isNotNull()), periods)
    counted = rows.groupBy("period", "keyword").agg(F.count("*").alias("count_approx"))
    least = counted.groupBy("period").agg((F.sum("count_approx") * min_share).alias("least"))
    return counted.join(least, "period").filter("count_approx >= least").drop("least")


def approx_keyword_heavy_hitters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_heavy_hitters(read_table(spark, tables_dir, "search_log"))


def period_user_features(search: DataFrame, test_account: DataFrame, periods=DEFAULT_PERIODS, buckets: int = 4096) -> DataFrame:
    """(period, user_id, features) for every non-test user with searches in a period. Words share ``buckets`` features."""
    from logweave.operators.classify import token_features
    excluded = test_account.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    rows = (with_period(search.filter(F.col("user_id").isNotNull()), periods)
            .join(excluded, "user_id", "left_anti"))
    users = rows.select("period", "user_id").distinct()
    feats = token_features(rows.filter(F.col("keyword").isNotNull()), ["period", "user_id"], "keyword", buckets)
    # users whose searches hold no token have no feature, but still count
    return users.join(feats, ["period", "user_id"], "left")


def search_label_classifier(search: DataFrame, user_label: DataFrame, test_account: DataFrame,
                            periods=DEFAULT_PERIODS, buckets: int = 4096) -> DataFrame:
    """Predicted interest label, with confidence, for every unlabeled searching user in each
    period; one Naive Bayes model per period, trained on the users with a resolved label."""
    from logweave.operators.classify import train_and_predict
    # features feed a label join, an anti join and several model passes: compute them once
    feats = period_user_features(search, test_account, periods, buckets).checkpoint()
    labels = resolved_labels(user_label).select("period", "user_id", "label")
    labeled = feats.join(labels, ["period", "user_id"])
    unlabeled = feats.join(labels, ["period", "user_id"], "left_anti")
    out = None
    for p in sorted(periods):
        scored = train_and_predict(labeled.filter(F.col("period") == p), unlabeled.filter(F.col("period") == p),
                                   "label", buckets)
        part = scored.select("period", "user_id", "predicted_label", "confidence")
        out = part if out is None else out.unionByName(part)
    return out


def search_label_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_label_classifier(read_table(spark, tables_dir, "search_log"),
                                   read_table(spark, tables_dir, "user_label"),
                                   read_table(spark, tables_dir, "test_account"))


def search_sessions(search: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's searches in sessions: one that comes more than ``gap_minutes`` after the one before
    starts a new session. Rows without a user or a valid time are dropped; times are UTC.

    Searches in one time slot as long as the gap always share a session. So rows are first reduced to
    slots, and the window sees at most one row per user and slot, however much a user searches.
    """
    gap = gap_minutes * 60_000_000
    text = F.col("datetime")
    at = F.when(text.rlike(SEARCH_TIME_PATTERN), F.unix_micros(F.concat(text, F.lit("Z")).try_cast("timestamp")))
    rows = search.select("user_id", "keyword", at.alias("at")).filter("user_id is not null and at is not null")
    slot = F.floor(F.col("at") / gap).alias("slot")
    searched = rows.groupBy("user_id", slot, "keyword").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    slots = searched.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    slots = (slots.withColumn("start", F.when(starts, F.col("first")))
             .withColumn("start", F.last("start", ignorenulls=True).over(in_order)))
    keywords = (searched.select("user_id", "slot", "keyword").join(slots.select("user_id", "slot", "start"), ["user_id", "slot"])
                .groupBy("user_id", "start").agg(F.count_distinct("keyword").alias("keywords")))
    sessions = slots.groupBy("user_id", "start").agg(F.max("last").alias("end"), F.sum("n").alias("searches"))
    return sessions.join(keywords, ["user_id", "start"]).select(
        "user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        ((F.col("end") - F.col("start")) / 1_000_000).alias("duration_seconds"), "searches", "keywords")


def search_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_sessions(read_table(spark, tables_dir, "search_log"))
