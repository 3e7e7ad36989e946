"""As-of joins: each row with the latest of another table's rows before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, slot: int,
                  inclusive: bool = False) -> DataFrame:
    """``rows`` with a struct column ``latest``: the event with equal keys and the largest ``at`` that is
    smaller than the row's, or with ``inclusive`` not larger. NULL if there is none or a key is NULL.

    ``at`` is a whole number in both tables. Of events at the same time the largest struct wins, its fields being
    compared in the order of the events' columns, NULL lowest; repeated events change nothing.

    Time is cut into slots, so that a busy key is spread over many tasks. An event of the row's own slot
    is found among that slot's rows. The latest one of all earlier slots comes from one row for each slot.
    """
    about = [c for c in events.columns if c not in keys and c != at]
    known = F.lit(True)
    for key in keys:
        known &= F.col(key).isNotNull()
    latest = F.struct(at, *about)
    both = (rows.select(*keys, at, F.struct(*rows.columns).alias("row"))
            .unionByName(events.filter(known).select(*keys, at, latest.alias("event")), allowMissingColumns=True)
            .withColumn("slot", F.col(at) - F.pmod(F.col(at), F.lit(slot))))
    within = Window.partitionBy(*keys, "slot").orderBy(at).rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    found = both.withColumn("same_slot", F.max("event").over(within)).filter("row is not null")
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (both.filter(known).groupBy(*keys, "slot").agg(F.max("event").alias("last"))
             .withColumn("earlier_slot", F.max("last").over(earlier)).drop("last"))
    return (found.join(slots, [*keys, "slot"], "left")
            .select("row.*", F.coalesce("same_slot", "earlier_slot").alias("latest")))

