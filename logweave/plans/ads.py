"""Ad-tracking jobs: the hourly funnel from a time-UUID keyed event log, the warehouse fact,
validation, and daily and hourly reports.

The funnel is one pass over the log: a single hash aggregate on the six-key grain computes
clicks, spend, mean bid and the three outcome counts together (one scan, one shuffle), instead
of four filtered aggregates merged by joins. Money is summed exactly as decimals and only the
final values become doubles; the mean bid is rounded half up from the exact decimal mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.timeuuid import (MICROS_PER_HOUR, floor_div, is_time_uuid, time_uuid_micros,
                                         utc_date_from_micros, utc_hour_from_micros, utc_text)
from logweave.operators.aggregates import expand_copies
from logweave.operators.asof import latest_before
from logweave.sources.tables import ChangelogTable, overwrite_partitions, read_table, store_counts

# event kinds the funnel counts, matched exactly ('Click' is not a click)
FUNNEL_KINDS = ["click", "qualified", "unqualified", "conversion"]
# kinds a valid tracking row may carry: the funnel kinds and the keep-alive ping
KNOWN_KINDS = FUNNEL_KINDS + ["alive"]

GRAIN = ["dates", "hours", "job_id", "campaign_id", "group_id", "publisher_id"]

FUNNEL_MEASURES = ["bid_set", "spend_hour", "clicks", "qualified_application", "disqualified_application",
                   "conversion"]

# the warehouse fact layout (the warehouse assigns the row id)
FACT_COLUMNS = ["job_id", "dates", "hours", "disqualified_application", "qualified_application", "conversion",
                "company_id", "group_id", "campaign_id", "publisher_id", "bid_set", "clicks", "impressions",
                "spend_hour", "sources"]

FACT_SOURCE = "Cassandra"  # where the tracking log is kept

TRACKING_SCHEMA = ("create_time string, bid double, campaign_id bigint, custom_track string, group_id bigint, "
                   "job_id bigint, publisher_id bigint, ts string, dl string, ua string")

# Holds every digit of a bid from a millionth to _LARGE, and sums of a hundred million such bids.
_BID = "decimal(38,18)"
_LARGE = 1e12


def decoded_events(tracking: DataFrame) -> DataFrame:
    """Tracking rows with the event time decoded from ``create_time`` (NULL unless a
    canonical version-1 UUID): ``event_micros``, ``event_time``, UTC ``dates`` and ``hours``."""
    micros = time_uuid_micros(F.col("create_time"))
    return (tracking.withColumn("event_micros", micros)
            .withColumn("event_time", F.timestamp_micros("event_micros"))
            .withColumn("dates", utc_date_from_micros(F.col("event_micros")))
            .withColumn("hours", utc_hour_from_micros(F.col("event_micros"))))


def funnel_events(tracking: DataFrame, kinds=FUNNEL_KINDS) -> DataFrame:
    """Rows that count towards the funnel: a decodable time and a funnel kind."""
    rows = tracking.select("create_time", "custom_track", "bid", "job_id", "campaign_id", "group_id",
                           "publisher_id").filter(F.col("custom_track").isin(list(kinds)))
    return decoded_events(rows).filter(F.col("event_micros").isNotNull())


def _kind_count(kind: str) -> Column:
    """Rows of one kind; NULL (not 0) when the group has none."""
    return F.sum(F.when(F.col("custom_track") == kind, F.lit(1))).cast("bigint")


def half_up_mean(total: str, n: str, digits: int = 2) -> Column:
    """``total / n`` rounded half up (away from zero) to ``digits`` places, exactly.

    ``total`` is a decimal sum below 10**20. Its whole part and its fraction are handled apart, so
    no intermediate result is rounded and none can move across a half-way point.
    """
    unit, size = 10 ** digits, f"CAST({n} AS DECIMAL(20,0))"
    fraction = f"(abs({total}) % 1) * {unit}"
    units = f"(CAST(floor(abs({total})) AS DECIMAL(21,0)) * {unit} + floor({fraction}))"
    rest = f"({units} % {size})"
    up = f"2 * {rest} >= {size} OR (2 * {rest} = {size} - 1 AND {fraction} - floor({fraction}) >= 0.5)"
    rounded = f"({units} - {rest}) / {size} + CASE WHEN {up} THEN 1 ELSE 0 END"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(sign({total}) * CAST({rounded} AS DOUBLE) / {unit} AS DOUBLE) END")


def _bid_sums(bid: Column) -> list[Column]:
    """Sums of bids: ``__spend`` exactly, and ``__large`` of those that no decimal sum could hold, as doubles."""
    large = F.abs(bid) >= _LARGE
    return [F.sum(F.when(~large, bid.try_cast(_BID))).alias("__spend"), F.sum(F.when(large, bid)).alias("__large")]


def _spend() -> Column:
    """Both sums of bids together; NULL if there was no bid."""
    exact = F.col("__spend").cast("double")
    return F.coalesce(exact + F.col("__large"), F.col("__large"), exact)


def _funnel_aggregates() -> list[Column]:
    click = F.col("custom_track") == "click"
    bid = F.when(click, F.col("bid"))
    return [
        *_bid_sums(bid),
        F.count(bid).alias("__bids"),
        _kind_count("click").alias("clicks"),
        _kind_count("qualified").alias("qualified_application"),
        _kind_count("unqualified").alias("disqualified_application"),
        _kind_count("conversion").alias("conversion"),
    ]


def _finish_funnel(agg: DataFrame, keys: list[str]) -> DataFrame:
    mean = F.when(F.col("__large").isNull(), half_up_mean("__spend", "__bids")).otherwise(F.round(_spend() / F.col("__bids"), 2))
    return agg.select(*keys, mean.alias("bid_set"), _spend().alias("spend_hour"), "clicks", "qualified_application",
                      "disqualified_application", "conversion")


def hourly_ad_funnel(tracking: DataFrame) -> DataFrame:
    """One row per hour and placement (six keys, NULL keys grouped together) with the mean
    click bid, spend, clicks and the three outcome counts; a measure with nothing to count is
    NULL."""
    agg = funnel_events(tracking).groupBy(*GRAIN).agg(*_funnel_aggregates())
    return _finish_funnel(agg, GRAIN)


def hourly_ad_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_ad_funnel(read_table(spark, tables_dir, "tracking"))


def ad_funnel_outer_join(tracking: DataFrame) -> DataFrame:
    """The funnel as four per-kind aggregates merged by full outer joins on the six keys,
    where NULL keys never match.

    Planned as a single aggregate: a group whose keys are all present merges its kinds (as
    the joins would), while a group with a NULL key keeps the kind in its grouping key and so
    yields one row per kind present, carrying only that kind's measures. Same rows as the
    join chain (``full_outer_fold``), one shuffle instead of seven.
    """
    any_null = None
    for k in GRAIN:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    rows = funnel_events(tracking).withColumn("__split", F.when(any_null, F.col("custom_track")))
    agg = rows.groupBy(*GRAIN, "__split").agg(*_funnel_aggregates())
    return _finish_funnel(agg, GRAIN)


def ad_funnel_outer_join_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_funnel_outer_join(read_table(spark, tables_dir, "tracking"))


def funnel_by_kind_joined(tracking: DataFrame) -> DataFrame:
    """The literal join form: four filtered aggregates chained with full outer joins. Kept as
    the executable statement of what ``ad_funnel_outer_join`` computes."""
    from logweave.operators.joins import full_outer_fold
    ev = funnel_events(tracking)
    click = _finish_funnel(ev.filter(F.col("custom_track") == "click").groupBy(*GRAIN).agg(*_funnel_aggregates()),
                           GRAIN).select(*GRAIN, "bid_set", "spend_hour", "clicks")
    parts = [click]
    for kind, name in [("qualified", "qualified_application"), ("unqualified", "disqualified_application"),
                       ("conversion", "conversion")]:
        parts.append(ev.filter(F.col("custom_track") == kind).groupBy(*GRAIN)
                     .agg(F.count(F.lit(1)).alias(name)))
    return full_outer_fold(parts, GRAIN).select(*GRAIN, *FUNNEL_MEASURES)


def ad_funnel_join_chain_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_by_kind_joined(read_table(spark, tables_dir, "tracking"))


def hourly_click_stats(tracking: DataFrame) -> DataFrame:
    """Mean bid, spend and clicks per hour and placement, click rows only."""
    return hourly_ad_funnel(tracking.filter(F.col("custom_track") == "click")).select(
        *GRAIN, "bid_set", "spend_hour", "clicks")


def hourly_click_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_click_stats(read_table(spark, tables_dir, "tracking"))


def job_companies(jobs: DataFrame) -> DataFrame:
    """The job dimension reduced to (job_id, company_id)."""
    return jobs.select(F.col("id").alias("job_id"), "company_id")


def ad_fact_table(funnel: DataFrame, jobs: DataFrame) -> DataFrame:
    """The funnel in the warehouse fact layout, with the job's company (NULL for unknown jobs)."""
    dim = job_companies(jobs).dropDuplicates(["job_id"])
    fact = funnel.join(dim, "job_id", "left")
    return fact.select(*[
        F.lit(None).cast("int").alias(c) if c == "impressions"
        else F.lit(FACT_SOURCE).alias(c) if c == "sources" else F.col(c)
        for c in FACT_COLUMNS])


def ad_fact_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_fact_table(hourly_ad_funnel(read_table(spark, tables_dir, "tracking")),
                         read_table(spark, tables_dir, "jobs"))


def tracking_decoded_times(tracking: DataFrame) -> DataFrame:
    """Each tracking row with its decoded UTC event time and its text; the client ``ts`` is
    dropped. One output row per input row."""
    ev = decoded_events(tracking.drop("ts"))
    return ev.select("create_time", "event_time", utc_text(F.col("event_time")).alias("event_text"), "job_id",
                     "custom_track", "bid", "campaign_id", "group_id", "publisher_id")


def tracking_decoded_times_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking_decoded_times(read_table(spark, tables_dir, "tracking"))


def tracking_validation(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every tracking row (all its columns) with a ``reason`` and ``accepted``.

    Reasons, first match wins: bad_uuid, repeat (all but one copy of identical rows),
    unknown_kind, unknown_job. Identical rows are found with an aggregate on all columns
    followed by re-expansion to the original multiplicity, so even a very large set of copies
    is pre-counted map-side rather than gathered into one task.
    """
    cols = tracking.columns
    groups = tracking.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    known = jobs.select(F.col("id").alias("__job")).filter(F.col("__job").isNotNull()).distinct()
    groups = groups.join(known, F.col("job_id") == F.col("__job"), "left")
    rows = expand_copies(groups, "__copies", "__copy")
    reason = (F.when(~is_time_uuid(F.col("create_time")), F.lit("bad_uuid"))
              .when(F.col("__copy") > 1, F.lit("repeat"))
              .when(~F.coalesce(F.col("custom_track").isin(KNOWN_KINDS), F.lit(False)), F.lit("unknown_kind"))
              .when(F.col("__job").isNull(), F.lit("unknown_job")))
    return rows.select(*cols, reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def tracking_quarantine(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    return tracking_validation(tracking, jobs).select("create_time", "custom_track", "job_id", "reason", "accepted")


def tracking_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the log into clean and quarantine tables, then returns every row's verdict."""
    from logweave.session import output_dir
    base = output_dir(spark, "tracking_validation", tables_dir)
    split_tracking(spark, read_table(spark, tables_dir, "tracking"), read_table(spark, tables_dir, "jobs"),
                   f"{base}/clean", f"{base}/quarantine", f"{base}/checked", f"{base}/counts")
    return spark.read.parquet(f"{base}/checked").select("create_time", "custom_track", "job_id", "reason", "accepted")


def split_tracking(spark: SparkSession, tracking: DataFrame, jobs: DataFrame, clean_path: str,
                   quarantine_path: str, work_path: str, counts_path: str) -> DataFrame:
    """Validate once, then write accepted rows to ``clean_path`` and rejects with their reason to
    ``quarantine_path``. Stores the counts per reason (NULL for accepted rows) at ``counts_path`` and
    returns them.

    The validated rows are written once to ``work_path`` so both outputs and the counts come
    from the same materialised result.
    """
    tracking_validation(tracking, jobs).write.mode("overwrite").parquet(work_path)
    checked = spark.read.parquet(work_path)
    checked.filter("accepted").drop("reason", "accepted").write.mode("overwrite").parquet(clean_path)
    checked.filter(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(quarantine_path)
    return store_counts(checked, "reason", counts_path)


def _money() -> Column:
    return F.coalesce(_spend(), F.lit(0.0))


def campaign_daily_performance(tracking: DataFrame) -> DataFrame:
    """Per campaign and day: counts of each kind (0 when none), spend and conversion rate."""
    ev = funnel_events(tracking)
    click = F.col("custom_track") == "click"
    agg = ev.groupBy("campaign_id", "dates").agg(
        F.count_if(click).alias("clicks"), *_bid_sums(F.when(click, F.col("bid"))),
        F.count_if(F.col("custom_track") == "qualified").alias("qualified"),
        F.count_if(F.col("custom_track") == "unqualified").alias("unqualified"),
        F.count_if(F.col("custom_track") == "conversion").alias("conversions"))
    return agg.select("campaign_id", "dates", "clicks", _money().alias("spend"), "qualified",
                      "unqualified", "conversions",
                      F.when(F.col("clicks") > 0, F.col("conversions") / F.col("clicks")).alias("conversion_rate"))


def campaign_daily_performance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_daily_performance(read_table(spark, tables_dir, "tracking"))


def company_daily_spend(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per company and day: spend, clicks, conversions and active jobs.

    Rows are first reduced to one per (job, day), so the dimension join sees aggregated
    rows, not raw events.
    """
    ev = funnel_events(tracking)
    click = F.col("custom_track") == "click"
    per_job = ev.groupBy("job_id", "dates").agg(
        *_bid_sums(F.when(click, F.col("bid"))),
        F.count_if(click).alias("__clicks"),
        F.count_if(F.col("custom_track") == "conversion").alias("__conv"))
    dim = job_companies(jobs).dropDuplicates(["job_id"])
    joined = per_job.join(dim, "job_id", "left")
    agg = joined.groupBy("company_id", "dates").agg(
        F.sum("__spend").alias("__spend"), F.sum("__large").alias("__large"), F.sum("__clicks").alias("clicks"), F.sum("__conv").alias("conversions"),
        F.count("job_id").alias("jobs"))
    return agg.select("company_id", "dates", _money().alias("spend"),
                      F.col("clicks").cast("bigint"), F.col("conversions").cast("bigint"), "jobs")


def company_daily_spend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_daily_spend(read_table(spark, tables_dir, "tracking"), read_table(spark, tables_dir, "jobs"))


def publisher_hourly_profile(tracking: DataFrame) -> DataFrame:
    """Per publisher and UTC hour of day: clicks, conversions and the hour's share of the
    publisher's clicks. The share window spans at most 24 aggregated rows per publisher."""
    ev = funnel_events(tracking)
    agg = ev.groupBy("publisher_id", "hours").agg(
        F.count_if(F.col("custom_track") == "click").alias("clicks"),
        F.count_if(F.col("custom_track") == "conversion").alias("conversions"))
    total = F.sum("clicks").over(Window.partitionBy("publisher_id"))
    return agg.select("publisher_id", "hours", "clicks", "conversions",
                      F.when(total > 0, F.col("clicks") / total).alias("share_of_clicks"))


def publisher_hourly_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publisher_hourly_profile(read_table(spark, tables_dir, "tracking"))


def job_orphan_report(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Tracking job ids missing from the job dimension, with row counts and decoded time range.
    Aggregated per job first, then anti-joined with the dimension."""
    ev = decoded_events(tracking.select("create_time", "job_id").filter(F.col("job_id").isNotNull()))
    per_job = ev.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_time"),
                                       F.max("event_time").alias("last_time"))
    known = jobs.select(F.col("id").alias("job_id")).filter(F.col("job_id").isNotNull()).distinct()
    return per_job.join(known, "job_id", "left_anti")


def job_orphan_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_orphan_report(read_table(spark, tables_dir, "tracking"), read_table(spark, tables_dir, "jobs"))


def jobs_dimension(spark: SparkSession, url: str, table: str = "job", quote: str = "", num_partitions: int = 8,
                   properties=None) -> DataFrame:
    """The job dimension through an aliased subquery run by the database, read in parallel
    ranges of job id: job_id, company_id, group_id, campaign_id."""
    from logweave.sources.jdbc import read_query
    def q(name: str) -> str:
        return f"{quote}{name}{quote}"
    query = (f"SELECT {q('id')} AS {q('job_id')}, {q('company_id')}, {q('group_id')}, {q('campaign_id')} "
             f"FROM {table}")
    return read_query(spark, url, query, "jobs_dim", q("job_id"), num_partitions, properties)


def incremental_ad_fact(spark: SparkSession, landing: str, schema, state_path: str,
                        max_files_per_trigger: int = 1) -> None:
    """Bring the warehouse fact up to date with tracking files that landed since the last run.

    * Progress: the tracking files are read with a file stream and an ``availableNow``
      trigger, so the checkpoint remembers which files were processed; a rerun only picks up
      new files, and a stopped run resumes from its last committed batch.
    * Upsert: a batch is reduced to counts and exact sums of its six-key groups. Those are added to
      what the groups had before the batch and stored under the six keys (NULL matching NULL), so
      no raw row is read twice and a replayed batch counts once.
    """
    from logweave.streaming.common import file_stream, run_until_caught_up
    totals = _fact_totals(spark, state_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = funnel_events(batch)
        days = [r[0] for r in events.select("dates").distinct().collect()]
        if not days:
            return
        sums = events.groupBy(*GRAIN).agg(*_funnel_aggregates())
        stored = totals.current(before=batch_id)
        if stored is not None:
            same_group = F.expr(" and ".join(f"a.{k} <=> b.{k}" for k in GRAIN))
            earlier = (stored.filter(F.col("dates").isin(days)).alias("a")
                       .join(sums.select(*GRAIN).alias("b"), same_group, "left_semi"))
            measures = [c for c in sums.columns if c not in GRAIN]
            sums = sums.unionByName(earlier).groupBy(*GRAIN).agg(*[F.sum(c).alias(c) for c in measures])
        totals.upsert(sums, batch_id)

    stream = file_stream(spark, "parquet", landing, schema, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(handle), f"{state_path}/checkpoint")


def _fact_totals(spark: SparkSession, state_path: str) -> ChangelogTable:
    return ChangelogTable(spark, f"{state_path}/totals", GRAIN)


def read_incremental_ad_fact(spark: SparkSession, state_path: str, jobs: DataFrame) -> DataFrame:
    """The fact rows of all tracking files processed so far, with the companies of ``jobs``."""
    return ad_fact_table(_finish_funnel(_fact_totals(spark, state_path).current(), GRAIN), jobs)


def load_ad_fact(spark: SparkSession, tracking: DataFrame, dimension_url: str, warehouse_url: str,
                 table: str = "events", properties=None, dimension_quote: str = "") -> DataFrame:
    """The warehouse load: the job dimension read from the relational database, the funnel
    enriched with it, and the fact rows appended to ``table`` in batches. Returns the rows."""
    from logweave.sources.jdbc import append_table
    dim = jobs_dimension(spark, dimension_url, quote=dimension_quote, properties=properties)
    jobs = dim.select(F.col("job_id").alias("id"), "company_id")
    fact = ad_fact_table(hourly_ad_funnel(tracking), jobs)
    append_table(fact, warehouse_url, table, properties)
    return fact


def job_response_times(tracking: DataFrame, jobs: DataFrame, salts: int = 64) -> DataFrame:
    """Per job: its first click, first qualified application and first conversion, and the clicks and
    spend before the first qualified application (NULL without one).

    A busy job's clicks are spread over ``salts`` parts, each joined with its own copy of the job's one
    row and summed there.
    """
    events = funnel_events(tracking).filter(F.col("job_id").isNotNull())

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("custom_track") == kind, F.col("event_micros"))).alias(kind)

    firsts = events.groupBy("job_id").agg(first("click"), first("qualified"), first("conversion"))
    salted = (firsts.filter("qualified is not null")
              .select("job_id", "qualified", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    before = (events.filter(F.col("custom_track") == "click")
              .select("job_id", "event_micros", "bid",
                      F.pmod(F.hash("create_time"), F.lit(salts)).alias("salt"))
              .join(salted, ["job_id", "salt"]).filter("event_micros < qualified")
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("clicks"), *_bid_sums(F.col("bid"))))
    answered = F.col("qualified").isNotNull()
    return (jobs.select(F.col("id").alias("job_id"), "company_id")
            .join(firsts, "job_id", "left").join(before, "job_id", "left")
            .select("job_id", "company_id", F.timestamp_micros("click").alias("first_click"),
                    F.timestamp_micros("qualified").alias("first_qualified"),
                    F.timestamp_micros("conversion").alias("first_conversion"),
                    ((F.col("qualified") - F.col("click")) / MICROS_PER_HOUR).alias("hours_to_qualified"),
                    F.when(answered, F.coalesce("clicks", F.lit(0))).alias("clicks_to_qualified"),
                    F.when(answered, _money()).alias("spend_to_qualified")))


def job_response_times_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_response_times(read_table(spark, tables_dir, "tracking"), read_table(spark, tables_dir, "jobs"))


def tracking_late_arrivals(landing: DataFrame) -> DataFrame:
    """Per UTC hour of event time: rows, rows that landed after a row of a later hour, and how far the
    latest of them was behind the newest event landed before it.

    Rows are first reduced to one per landing time and event hour. The newest event before a landing
    time is the larger of two running maxima: over earlier ten-minute slots, and within the slot.
    """
    events = landing.select(time_uuid_micros(F.col("create_time")).alias("at"),
                            F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed")).filter("at is not null")
    groups = events.groupBy("landed", floor_div(F.col("at"), MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("oldest"), F.max("at").alias("newest"))
    groups = groups.withColumn("slot", floor_div(F.col("landed"), MICROS_PER_HOUR // 6))
    # One row per slot: small enough for one running maximum.
    slots = groups.groupBy("slot").agg(F.max("newest").alias("newest")).selectExpr(
        "slot", "max(newest) over (order by slot rows between unbounded preceding and 1 preceding) as slots_before")
    earlier = Window.partitionBy("slot").orderBy("landed").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("slots_before", F.max("newest").over(earlier))
    late = floor_div(F.col("seen"), MICROS_PER_HOUR) > F.col("hour")
    return (groups.join(slots, "slot").withColumn("seen", seen).groupBy("hour")
            .agg(F.sum("n").alias("row_count"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"),
                 F.max(F.when(late, F.col("seen") - F.col("oldest"))).alias("behind"))
            .select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("event_hour"), "row_count", "late_rows",
                    (F.col("behind") / 1_000_000).alias("max_behind_seconds")))


def tracking_late_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking_late_arrivals(read_table(spark, tables_dir, "tracking_landing"))


def conversion_attribution(tracking: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Every conversion with the last click on its job before it, however long before. Of clicks at the same time
    the largest publisher_id counts, then the largest campaign_id. Without such a click, its columns are NULL.

    ``slot_minutes`` sets how finely a busy job's rows are spread over tasks; it does not change the result.
    """
    events = funnel_events(tracking, ["click", "conversion"]).withColumnRenamed("event_micros", "at")
    conversions = events.filter("custom_track = 'conversion'").select("create_time", "job_id", "at", "event_time")
    clicks = events.filter("custom_track = 'click'").select("job_id", "at", "publisher_id", "campaign_id")
    credited = latest_before(conversions, clicks, ["job_id"], "at", slot_minutes * 60_000_000)
    return credited.select("create_time", "job_id", F.col("event_time").alias("conversion_time"),
                           F.timestamp_micros("latest.at").alias("click_time"), "latest.publisher_id", "latest.campaign_id",
                           ((F.col("at") - F.col("latest.at")) / MICROS_PER_HOUR).alias("hours_to_convert"))


def conversion_attribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_attribution(read_table(spark, tables_dir, "tracking"))


def load_tracking_export(spark: SparkSession, export: DataFrame, rows_path: str, funnel_path: str) -> DataFrame:
    """Store an export of the tracking log by ``event_date``, the UTC day of its time UUID (NULL if
    that is invalid), and the hourly funnel of the stored rows by day. Returns the stored rows.

    Every row is kept as it is. Loading an export again replaces its days with the same rows.
    """
    day = utc_date_from_micros(time_uuid_micros(F.col("create_time")))
    overwrite_partitions(export.withColumn("event_date", day), rows_path, ["event_date"])
    stored = spark.read.schema(f"{TRACKING_SCHEMA}, event_date date").parquet(rows_path)
    overwrite_partitions(hourly_ad_funnel(stored), funnel_path, ["dates"])
    return stored
