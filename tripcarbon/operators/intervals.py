"""Joins and counts over time that split busy places into short stretches of time.

A third of all trips may start in one zone. So nothing here puts all events of
a zone in order at once: events are ordered within a day or an hour, and what
earlier stretches say about a later one is added from one row for each stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.functions.time import minute_start, whole_minutes, whole_seconds

MINUTES_A_DAY = 24 * 60
SECONDS_A_STRETCH = 60 * 60
# Shares are added when an interval begins and subtracted when it ends, so they must add up exactly.
SHARE = "decimal(38,16)"


def under_way(intervals: DataFrame, keys: list[str], start: str, end: str, amount: str) -> DataFrame:
    """How many intervals are under way in each minute: ``keys``, ``minute_start``, ``n`` and ``amount``.

    An interval counts from the minute in which it starts to that in which it
    ends, both included; if it doesn't end after its start, in the first only.
    Its amount is spread evenly over its minutes. Minutes without intervals
    have no row; ``amount`` is NULL where all amounts are.

    Only the two ends of an interval are sent, added up for each minute first,
    so what is shuffled grows with the calendar rather than with the intervals.
    Intervals are cut at midnight, and each day is swept alone.
    """
    first = whole_minutes(start)
    last = F.when(F.col(end) > F.col(start), whole_minutes(end)).otherwise(first)
    share = (F.col(amount) / (F.col("last") - F.col("first") + 1)).cast(SHARE)
    spans = intervals.select(*keys, first.alias("first"), last.alias("last"), amount).withColumn("share", share)
    day_of = lambda minute: F.floor(F.col(minute) / MINUTES_A_DAY)
    spans = spans.withColumn("day", F.explode(F.sequence(day_of("first"), day_of("last"))))

    begin = F.greatest("first", F.col("day") * MINUTES_A_DAY)
    after = F.least("last", F.col("day") * MINUTES_A_DAY + MINUTES_A_DAY - 1) + 1
    edge = lambda minute, step, share: F.struct(minute.alias("minute"), F.lit(step).alias("step"), share.alias("share"))
    edges = F.inline(F.array(edge(begin, 1, F.col("share")), edge(after, -1, -F.col("share"))))
    changes = spans.select(*keys, "day", edges).groupBy(*keys, "day", "minute").agg(
        F.sum("step").alias("n"),
        F.coalesce(F.sum(F.when(F.col("share").isNotNull(), F.col("step"))), F.lit(0)).alias("valued"),
        F.coalesce(F.sum("share"), F.lit(0).cast(SHARE)).alias("amount"),
    )
    day = Window.partitionBy(*keys, "day").orderBy("minute")
    upto = {c: F.sum(c).over(day) for c in ("n", "valued", "amount")}
    states = changes.withColumns({**upto, "until": F.lead("minute").over(day)}).where("n > 0")
    return states.select(
        *keys,
        F.explode(F.sequence(F.col("minute"), F.col("until") - 1)).alias("minute"),
        "n",
        F.when(F.col("valued") > 0, F.col("amount").cast("double")).alias("amount"),
    ).withColumns({"minute": minute_start("minute")}).withColumnRenamed("minute", "minute_start")


def latest_before(asked: DataFrame, events: DataFrame, keys: list[str], at: str) -> DataFrame:
    """Each row of ``asked`` with ``latest``: the last time at or before its own at which an event has the same keys.

    Both tables hold ``keys``, which are never NULL, and the time ``at``.
    ``latest`` is NULL where no event came before.

    Times are ordered within one hour of one key. The last event of all
    earlier hours comes from one row for each hour with events or questions.
    """
    rows = asked.select(*keys, at, F.lit(True).alias("asks"), F.lit(None).cast(asked.schema[at].dataType).alias("event"))
    rows = rows.unionByName(events.select(*keys, at, F.lit(False).alias("asks"), F.col(at).alias("event")))
    rows = rows.withColumn("stretch", F.floor(whole_seconds(at) / SECONDS_A_STRETCH))
    # Rows with equal times belong to the same frame, whatever their order.
    within = F.max("event").over(Window.partitionBy(*keys, "stretch").orderBy(at))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "stretch").agg(F.max("event").alias("event"))
    carried = carried.select(*keys, "stretch", F.max("event").over(earlier).alias("carried"))
    found = rows.withColumn("within", within).where("asks").join(carried, [*keys, "stretch"])
    return found.select(*keys, at, F.coalesce("within", "carried").alias("latest"))


TRIP = ["vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "trip_distance"]


def near_repeats(stored: DataFrame, delivery: DataFrame, seconds: int = 60, hundredths: int = 10) -> DataFrame:
    """Trips of ``delivery`` that nearly repeat stored ones: the columns of ``TRIP``, and how many they repeat.

    A repeat has the same vendor and zones; pickup and dropoff differ by at
    most ``seconds`` each, and the miles by at most ``hundredths`` of a mile.
    Every delivered trip with a repeat has a row, equal ones too.

    Pickups are put into bins as long as the allowed difference, so a trip
    meets only the stored trips of its own and the two neighbouring bins. Equal
    trips are joined once, with their number.
    """
    known = stored.groupBy(*TRIP).agg(F.count(F.lit(1)).alias("times"))
    asked = delivery.groupBy(*TRIP).agg(F.count(F.lit(1)).alias("copies"))
    bin_ = F.floor(whole_seconds("pickup_ts") / seconds)
    exact = ["vendor_id", "pu_location_id", "do_location_id"]
    known = known.select(*exact, bin_.alias("bin"), "times", *[F.col(c).alias(f"known_{c}") for c in TRIP if c not in exact])
    asked = asked.withColumn("bin", F.explode(F.array(bin_ - 1, bin_, bin_ + 1)))

    apart = F.make_dt_interval(secs=F.lit(seconds))
    close = lambda c: F.col(f"known_{c}").between(F.col(c) - apart, F.col(c) + apart)
    miles = lambda c: F.round(F.col(c) * 100).cast("long")
    near = close("pickup_ts") & close("dropoff_ts") & (F.abs(miles("trip_distance") - miles("known_trip_distance")) <= hundredths)
    found = asked.join(known, [*exact, "bin"]).where(near).groupBy(*TRIP, "copies").agg(F.sum("times").alias("matches"))
    return found.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
