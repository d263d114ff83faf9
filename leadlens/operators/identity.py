"""Who is who: identifiers of one person, joined through any chain of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.phones import phone_key
from leadlens.operators.graphs import connected_components
from leadlens.sources.scratch import stage


def identity_records(forms: DataFrame, accounts: DataFrame, installs: DataFrame, visits: DataFrame) -> DataFrame:
    """The identifiers that each record names together, as ``kind:id`` texts in the array ``ids``."""
    def ids(rows: DataFrame, *named) -> DataFrame:
        texts = F.array(*(F.concat(F.lit(f"{kind}:"), value.cast("string")) for kind, value in named))
        return rows.select(F.array_compact(texts).alias("ids"))

    return (ids(forms, ("phone", phone_key("phone")), ("token", F.col("phone_token")))
            .union(ids(accounts, ("user", F.col("user_id")), ("phone", phone_key("phone")), ("token", F.col("phone_token"))))
            .union(ids(installs, ("device", F.col("device_id")), ("user", F.col("user_id"))))
            .union(ids(visits, ("phone", phone_key("phone")), ("phone", phone_key("alt_phone"))))
            .distinct())


def identity_graph(records: DataFrame) -> DataFrame:
    """Group identifiers that a chain of records connects.

    ``records`` has an array ``ids`` of ``kind:id`` texts.  Returns each ``kind``
    and ``id`` with ``person``, the smallest text of its group in binary order,
    and the group's ``size``.  An identifier with very many records, such as a
    test number, only adds rows to joins, which Spark splits by size.
    """
    records = stage(records, "identity_records")
    links = records.where("size(ids) > 1").select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 9)).alias("b"))
    people = connected_components(links)
    every = records.select(F.explode("ids").alias("node")).distinct()
    placed = every.join(people, "node", "left").select("node", F.coalesce("component", "node").alias("person"))
    placed = stage(placed, "identities")
    sizes = placed.groupBy("person").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, "person").select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substr(node, instr(node, ':') + 1)").alias("id"),
        "person", "size")
