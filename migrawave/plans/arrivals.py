"""When the target answers: bursts of acknowledgements, time to an answer, and shifts of their rate.

Acknowledgements are first reduced to short stretches of time, so that whatever looks along the time
axis (windows, the search for shifts) handles a number of rows that grows with the time covered, not with the feed.
Times have no zone, and differences between them are taken as they stand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules

MICROSECONDS_PER_HOUR = 3_600_000_000


def delivery_bursts(acks: DataFrame, gap_minutes: int = 10, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Acknowledgements of an entity that follow each other within the gap, and the silence before each burst.

    No burst ends inside a stretch as long as the gap, so only the first and last arrivals of
    each stretch are compared with each other.
    """
    stretches = acks.groupBy("entity", F.window("received", f"{gap_minutes} minutes").start.alias("stretch")).agg(
        F.min("received").alias("first"),
        F.max("received").alias("last"),
        F.count("*").alias("n"),
        F.count_if(F.col("mig_status_flg") == rules.rejected_status).alias("rejected"),
    )
    in_order = Window.partitionBy("entity").orderBy("stretch")
    before = F.lag("last").over(in_order)
    apart = before.isNull() | (F.col("first") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    marked = stretches.withColumn("begins", apart.cast("int"))
    bursts = (
        marked.withColumn("burst", F.sum("begins").over(in_order))
        .groupBy("entity", "burst")
        .agg(
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
            F.sum("n").alias("ack_rows"),
            F.sum("rejected").alias("rejected_rows"),
        )
    )
    earlier = F.lag("last_received").over(Window.partitionBy("entity").orderBy("burst"))
    quiet = F.timestamp_diff("MICROSECOND", earlier, F.col("first_received")) / F.lit(1e6)
    return bursts.withColumn("quiet_seconds", quiet).drop("burst")


def answer_times(staged: DataFrame, acks: DataFrame) -> DataFrame:
    """(entity, hours, answered) for every staged instance (entity, instance_id, mig_load_num) of an acknowledged wave.

    Hours run from the wave's first acknowledgement to the instance's own, or to the last of all if it has none.
    """
    instance = ["entity", "instance_id", "mig_load_num"]
    answers = acks.groupBy(*instance).agg(F.min("received").alias("answered_at"))
    # One row for each wave.
    starts = acks.groupBy("mig_load_num").agg(F.min("received").alias("started")).join(acks.agg(F.max("received").alias("watched_until")))
    timed = staged.select(*instance).distinct().join(answers, instance, "left").join(F.broadcast(starts), "mig_load_num")
    micros = F.timestamp_diff("MICROSECOND", F.col("started"), F.coalesce("answered_at", "watched_until"))
    return timed.select("entity", F.floor(micros / MICROSECONDS_PER_HOUR).alias("hours"), F.col("answered_at").isNotNull().alias("answered"))


def answer_time_curve(times: DataFrame) -> DataFrame:
    """Per entity and hour with an answer: instances still open, those answered, and the estimated share unanswered after it.

    Instances without an answer count as open for as long as they were watched (a product-limit estimate).
    """
    hourly = times.groupBy("entity", F.col("hours").alias("hour")).agg(F.count("*").alias("n"), F.count_if("answered").alias("answered"))
    from_here = Window.partitionBy("entity").orderBy(F.desc("hour"))
    up_to_here = Window.partitionBy("entity").orderBy("hour")
    open_then = hourly.withColumn("at_risk", F.sum("n").over(from_here)).where("answered > 0")
    share = F.product(1 - F.col("answered") / F.col("at_risk")).over(up_to_here)
    return open_then.select("entity", "hour", "at_risk", "answered", share.alias("unanswered_share"))


def best_cuts(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of hourly counts so that a constant rate within each span explains it best.

    A span of h hours with n rows costs -2 n ln(n / h), each cut the penalty. Of equal totals the one with the fewest cuts
    wins, then the one with the earliest.
    """
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    total = np.zeros(len(before))
    cuts: list[tuple[int, ...]] = [()]
    for end in range(1, len(before)):
        n, hours = before[end] - before[:end], end - np.arange(end)
        costs = total[:end] - 2 * n * np.log(np.where(n > 0, n, 1) / np.where(n > 0, hours, 1)) + penalty * (np.arange(end) > 0)
        least = costs.min()
        equal = np.flatnonzero(costs <= least + 1e-9 * max(1.0, abs(least)))
        choices = [cuts[start] + ((int(start),) if start else ()) for start in equal]
        total[end] = least
        cuts.append(min(choices, key=lambda x: (len(x), x)))
    return list(cuts[-1])


def _shifts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Cuts of one entity's series, given its hours with rows and the range of the whole table."""
    first, last = int(pdf["first_hour"].iloc[0]), int(pdf["last_hour"].iloc[0])
    counts = np.zeros(last - first + 1)
    counts[pdf["hour"] - first] = pdf["n"]
    cuts = best_cuts(counts, 3 * np.log(len(counts)))
    edges = [0, *cuts, len(counts)]
    rates = [counts[a:b].mean() for a, b in zip(edges, edges[1:])]
    entity, series = pdf["entity"].iloc[0], pdf["series"].iloc[0]
    rows = [(entity, series, first + cut, *pair) for cut, pair in zip(cuts, zip(rates, rates[1:]))]
    return pd.DataFrame(rows, columns=["entity", "series", "hour", "rate_before", "rate_after"])


def arrival_change_points(acks: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Hours at which the hourly rate of an entity's arrivals, or of its rejections, shifted."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("received")) / MICROSECONDS_PER_HOUR)
    hourly = acks.groupBy("entity", hour.alias("hour")).agg(
        F.count("*").alias("arrived"), F.count_if(F.col("mig_status_flg") == rules.rejected_status).alias("rejected")
    )
    series = hourly.unpivot(["entity", "hour"], ["arrived", "rejected"], "series", "n")
    bounded = series.join(F.broadcast(hourly.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))))
    found = bounded.groupBy("entity", "series").applyInPandas(_shifts, "entity string, series string, hour long, rate_before double, rate_after double")
    return found.select("entity", "series", F.timestamp_add("HOUR", F.col("hour"), epoch).alias("changed_at"), "rate_before", "rate_after")
