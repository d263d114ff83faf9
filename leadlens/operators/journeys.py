"""Multi-touch credit: what each lead source adds to the chance of a loan.

A phone's touches form a journey that ends with a loan or is lost.  Steps from
one source to the next are counted over all journeys, which makes them a Markov
chain with two final states.  A source's credit follows from how many journeys
would no longer reach a loan if every step into that source were lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.phones import phone_array

CREDITS = "touch_source string, removal double, credit double"


def journey_touches(touches: DataFrame, completed: DataFrame) -> DataFrame:
    """Touches up to the phone's first completed loan, with ``won`` for phones that have one."""
    loans = completed.select(F.explode(phone_array("phone", "alt_phone")).alias("phone"), "visit_date").groupBy(
        "phone").agg(F.min("visit_date").alias("first_loan"))
    return touches.join(loans, "phone", "left").where("first_loan is null or to_date(touch_ts) <= first_loan").select(
        "phone", F.to_date("touch_ts").alias("day"), F.struct("touch_ts", "origin", "touch_id").alias("place"),
        F.coalesce("touch_source", F.lit("unknown")).alias("source"), F.col("first_loan").isNotNull().alias("won"))


def journey_steps(touches: DataFrame) -> DataFrame:
    """How often one source follows another: ``before`` (null at the start), ``after`` (null at the end), ``won``, ``n``.

    Steps within a day are found per phone and day; the steps between days from
    each day's first and last touch.  A phone with a large share of all touches
    is therefore spread over its days.
    """
    within = Window.partitionBy("phone", "day").orderBy("place")
    inner = touches.withColumn("after", F.lead("source").over(within)).where("after is not null").select(
        F.col("source").alias("before"), "after", "won")
    days = touches.groupBy("phone", "day").agg(F.min_by("source", "place").alias("first"),
                                               F.max_by("source", "place").alias("last"), F.first("won").alias("won"))
    ordered = Window.partitionBy("phone").orderBy("day")
    linked = days.withColumns({"before": F.lag("last").over(ordered), "next": F.lead("day").over(ordered)})
    entries = linked.select("before", F.col("first").alias("after"), "won")
    ends = linked.where("next is null").select(F.col("last").alias("before"), F.lit(None).cast("string").alias("after"), "won")
    return inner.union(entries).union(ends).groupBy("before", "after", F.expr("won and after is null").alias("won")).agg(
        F.count(F.lit(1)).alias("n"))


def removal_effects(steps: list[tuple[str | None, str | None, bool, int]]) -> list[tuple[str, float | None, float | None]]:
    """Removal effect and credit of each source, solved for all sources at once.

    With ``V`` the expected visits of each source from each source, a journey
    reaches source ``s`` with the chance ``(start V)[s] / V[s, s]`` and a loan
    from there with ``(V loan)[s]``.  Their product is what removing ``s`` loses.
    """
    sources = sorted({source for before, after, *_ in steps for source in (before, after) if source is not None})
    place = {source: i + 1 for i, source in enumerate(sources)}  # 0 is the start
    counts = np.zeros((len(sources) + 1, len(sources) + 2))
    for before, after, won, n in steps:
        column = place[after] - 1 if after is not None else len(sources) + (not won)
        counts[place.get(before, 0), column] += n
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    moves, loan = shares[1:, :len(sources)], shares[1:, len(sources)]
    visits = np.linalg.inv(np.eye(len(sources)) - moves)
    reached = shares[0, :len(sources)] @ visits
    total = float(reached @ loan)
    if total <= 0:
        return [(source, None, None) for source in sources]
    removal = reached / np.diag(visits) * (visits @ loan) / total
    credit = removal / removal.sum() * counts[:, len(sources)].sum()
    return list(zip(sources, removal.tolist(), credit.tolist()))


def removal_credit(touches: DataFrame, completed: DataFrame) -> DataFrame:
    """Credit of each source for the journeys that end with a loan.

    One row per source: ``journeys`` that touch it, ``removal`` (the share of
    loans lost without it) and ``credit``; the credits add up to the number of
    journeys with a loan.  Both are null if no journey has one.  Only the counts
    of steps between sources reach the driver, a square table of the sources.
    """
    kept = journey_touches(touches, completed)
    touched = kept.groupBy("source").agg(F.count_distinct("phone").alias("journeys"))
    effects = removal_effects([tuple(row) for row in journey_steps(kept).collect()])
    return touched.join(F.broadcast(touches.sparkSession.createDataFrame(effects, CREDITS)),
                        F.col("source") == F.col("touch_source")).select("touch_source", "journeys", "removal", "credit")
