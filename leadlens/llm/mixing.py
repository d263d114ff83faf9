"""Samples documents so that sources, languages and topics reach target shares of the tokens.

Targets are given for each column alone, not for their combinations.
Iterative proportional fitting finds the weights of the combinations: it
scales them to meet one column's targets after the other until all hold.
Documents are then drawn with the chance that their combination's weight asks
for, decided by a hash of the row, so a repeated task draws the same ones.

No document is drawn twice, so weights are divided by a common scale.  If that
were the largest weight, one rare value would thin out everything else.  It is
the weight that the most raised combinations reach only once they hold a
meaningful share of all tokens; what lies above it is kept whole.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.scratch import stage
from leadlens.sources.tables import read_table

#: A document's topic is the first whose pattern its text matches.
TOPICS = (("licensing", r"(?i)licen[sc]e|copyright"), ("contact", r"\w@\w|\+\d+[ (]"), ("markup", r"</?\w+>|https?://"))
COLUMNS = ("source", "lang", "topic")
#: A combination takes about 170 bytes of a broadcast; up to this many, 85 MB, are broadcast.
BROADCAST_CELLS = 500_000
#: Shares are pulled towards equality by this power, which raises small sources and lowers large ones.
EVENNESS = 0.85
#: The most raised combinations set the common scale once they hold this share of the tokens.
MEANINGFUL = 0.05

_log = logging.getLogger(__name__)


def topic(text: Column) -> Column:
    """Topic of a text; ``general`` if no pattern matches or the text is null."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, rounds: int = 100,
         tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with the ``weight`` that makes their tokens meet the target shares of every column.

    ``cells`` is a stored table with one row for each combination of
    ``COLUMNS`` and its ``tokens``.  ``targets`` maps columns to shares by
    value; a column without any gets tempered shares.  Values without tokens
    are left out and the other shares scaled up.  A weight is the product of
    one factor for each column's value, so only the factors change from round
    to round.  Targets that contradict each other cannot all be met; the search
    then ends when a further round brings them no closer.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    factors = {name: _goals(cells, name, (targets or {}).get(name)) for name in COLUMNS}
    before = float("inf")
    for _ in range(rounds):
        for name in COLUMNS:
            others = [other for other in COLUMNS if other != name]
            held = _with_factors(cells, factors, others).groupBy(name).agg(
                F.sum(reduce(mul, (F.col(f"{other}_factor") for other in others), F.col("tokens") / total)).alias("held"))
            factors[name] = stage(factors[name].join(held, name).select(
                name, "goal", F.when(F.col("held") > 0, F.col("goal") / F.col("held")).otherwise(0.0).alias("factor"),
                F.abs(F.col("held") * F.col("factor") - F.col("goal")).alias("off")), "factors")
        worst = reduce(DataFrame.union, (table.select("off") for table in factors.values())).agg(F.max("off")).first()[0]
        if not worst or worst < tolerance or abs(before - worst) < tolerance / 10:
            break
        before = worst
    weight = reduce(mul, (F.col(f"{name}_factor") for name in COLUMNS))
    return _with_factors(cells, factors, COLUMNS).select(
        *COLUMNS, "tokens", F.when(F.col("tokens") > 0, weight).otherwise(1.0).alias("weight"))


def _goals(cells: DataFrame, name: str, given: dict[str, float] | None) -> DataFrame:
    """Each value of a column with its target share and a factor of 1."""
    sizes = cells.groupBy(name).agg(F.sum("tokens").alias("size"))
    if given is None:
        share = F.pow(F.col("size").cast("double"), F.lit(EVENNESS))
    else:
        table = cells.sparkSession.createDataFrame([(value, float(goal)) for value, goal in given.items()],
                                                   f"{name} string, share double")
        sizes, share = sizes.join(table, name, "left"), F.coalesce("share", F.lit(0.0))
    goals = stage(sizes.select(name, F.when(F.col("size") > 0, share).otherwise(0.0).alias("goal")), "goals")
    whole = goals.agg(F.sum("goal")).first()[0] or 1.0
    return goals.select(name, (F.col("goal") / whole).alias("goal"), F.lit(1.0).alias("factor"))


def _with_factors(cells: DataFrame, factors: dict[str, DataFrame], names: Iterable[str]) -> DataFrame:
    for name in names:
        cells = cells.join(factors[name].select(name, F.col("factor").alias(f"{name}_factor")), name)
    return cells


def common_scale(cells: DataFrame) -> float:
    """The weight from which on a combination is drawn whole.

    Combinations are counted by the magnitude of their weights, in steps of
    one percent, so the result is a weight that one of them has.
    """
    counted = cells.where("tokens > 0 and weight > 0").groupBy(F.floor(F.ln("weight") * 100).alias("size")).agg(
        F.max("weight").alias("weight"), F.sum("tokens").alias("tokens")).orderBy(F.desc("size")).collect()
    total, held = sum(row.tokens for row in counted), 0
    for row in counted:
        held += row.tokens
        if held >= MEANINGFUL * total:
            return row.weight
    return 1.0


def draw(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 7) -> DataFrame:
    """Give every row its chance of being drawn, and draw.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; other columns
    stay as they are, but for any named ``tokens``, ``weight``, ``chance``,
    ``drawn`` or ``share_kept``, which are replaced.  ``targets`` maps ``source``, ``lang`` or
    ``topic`` to shares by value; a column without targets gets tempered shares
    of what it holds.  A null source or language is a value of its own.  Rows
    of a combination without tokens are always drawn.  ``weight`` is what the
    combination's tokens should be multiplied by, ``chance`` is that weight
    over the common scale, at most 1.  ``share_kept`` is the share of all
    tokens that the draw is expected to keep, the same in every row.
    """
    docs = docs.drop("tokens", "weight", "chance", "drawn", "share_kept", "_cell")
    own = {"source": F.coalesce("source", F.lit("(none)")), "lang": F.coalesce("lang", F.lit("(none)")),
           "topic": topic(F.col("text"))}
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    cells = stage(docs.select(*(own[name].alias(name) for name in COLUMNS), tokens.alias("tokens")).groupBy(
        *COLUMNS).agg(F.sum("tokens").alias("tokens")), "cells")
    weighted = stage(rake(cells, targets), "weights")
    chance = F.when(F.col("tokens") > 0, F.least(F.col("weight") / common_scale(weighted), F.lit(1.0))).otherwise(1.0)
    kept = weighted.agg(F.try_divide(F.sum(F.col("tokens") * chance), F.sum("tokens"))).first()[0] or 0.0
    _log.info("The draw is expected to keep %.1f %% of the tokens", 100 * kept)
    table = weighted.select(F.struct(*COLUMNS).alias("_key"), "weight", chance.alias("chance"))
    if weighted.count() <= BROADCAST_CELLS:
        table = F.broadcast(table)
    joined = docs.withColumns({"_cell": F.struct(*(own[name].alias(name) for name in COLUMNS)), "tokens": tokens}).join(
        table, F.expr("_cell = _key"), "left")
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(2 ** 53))
    return joined.withColumns({"topic": F.col("_cell.topic"), "drawn": number < F.col("chance"),
                               "share_kept": F.lit(kept)}).drop("_cell", "_key")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its topic, weight and chance, and whether it was drawn."""
    return draw(read_table(spark, base, "documents")).select("doc_id", "source", "lang", "topic", "tokens", "weight",
                                                             "chance", "drawn", "share_kept")
