"""Finds secrets in every version of a document ever seen, scanning each content once.

Versions are content-addressed: equal contents are one blob, whatever their
paths.  A ledger on shared storage records which rule versions have scanned
which blobs.  A run scans only the pairs that the ledger lacks, appends what it
found, and joins the findings of all blobs back to all their paths.

Everything runs as built-in expressions.  Spark has no function for the
positions of all matches, so they come from the text between the matches:
``split`` cuts it by the pattern, and running sums of the pieces' lengths and
the matches' lengths give each start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.joins import salted_left_join, with_size_checked
from leadlens.sources.scratch import new_folder, stage
from leadlens.sources.tables import read_table

#: A blob to scan takes about 170 bytes of a broadcast; up to this many, 85 MB, are broadcast.
BROADCAST_BLOBS = 500_000


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has at least ``shortest`` characters.

    Raise ``version`` with every change of the rule, so that old blobs are
    scanned again.  The ledger knows a rule by ``kind`` and ``version``, so
    rules may be added, removed or moved; no two may have the same kind.
    """

    kind: str
    version: int
    pattern: str
    shortest: int
    group: int = 0


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18),
    # Runs of 16 and more are all that counts, and asking for them at once avoids a match for every short one.
    Rule("hex", 1, r"[0-9a-f]{16,}", 16),
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("webtoken", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
)
LEDGER = "blob binary, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """For each match: rule number, its place in the row of matches, the text before it, its size, whether it counts."""
    pattern = F.lit(rule.pattern)
    before = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else sizes
    rows = F.transform(F.arrays_zip(before.alias("before"), sizes.alias("size"), values.alias("value")),
                       lambda x, i: F.struct(F.lit(number).alias("rule"), i.alias("place"),
                                             x["before"].cast("long").alias("before"), x["size"].alias("size"),
                                             (x["value"] >= rule.shortest).alias("counts")))
    return F.filter(rows, lambda x: x["size"].isNotNull())


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return the findings of each.

    ``versions`` has ``path`` and ``content``; a path may come with several
    contents and a content under several paths.  ``ledger`` is the ledger's
    folder on shared storage; it is made on the first run.  Returns one row per
    version: ``path``, ``blob`` (SHA-256 of the content) and ``spans``, an array
    of ``start``, ``rule`` (its position in ``rules``) and ``end`` in that
    order; positions count code points and the end is exclusive.  A null
    content is empty.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("two rules have the same kind")
    spark = versions.sparkSession
    text = F.coalesce(F.col("content"), F.lit(""))
    blob = F.unhex(F.sha2(text.cast("binary"), 256))
    known = stage(versions.select("path", blob.alias("blob")), "versions")
    current = F.array(*(F.struct(F.lit(i).alias("rule"), F.lit(rule.kind).alias("kind"),
                                 F.lit(rule.version).alias("version"))
                        for i, rule in enumerate(rules)))
    wanted = known.groupBy("blob").agg(F.min("path").alias("path"))
    seen = _read_ledger(spark, ledger)
    if seen is None:
        todo = wanted.withColumn("todo", F.lit(2 ** len(rules) - 1))
    else:
        done = seen.join(F.broadcast(spark.range(1).select(F.inline(current))), ["kind", "version"])
        done = done.select("blob", "rule").distinct().groupBy("blob").agg(F.sum(F.expr("shiftleft(1, rule)")).alias("done"))
        todo = wanted.join(done, "blob", "left").withColumn(
            "todo", (F.lit(2 ** len(rules) - 1) - F.coalesce("done", F.lit(0))).cast("int")).where("todo != 0")
    todo = stage(todo.select(F.col("blob").alias("new_blob"), F.col("path").alias("new_path"), "todo"), "unseen")

    fresh = versions.select("path", text.alias("content"), blob.alias("blob")).join(
        with_size_checked(todo, BROADCAST_BLOBS), F.expr("blob = new_blob and path <=> new_path"))
    found = F.concat(*(F.when(F.expr(f"(todo & {2 ** i}) != 0") & F.col("content").rlike(rule.pattern),
                              _matches(F.col("content"), i, rule)).otherwise(F.array()) for i, rule in enumerate(rules)))
    # The same content may stand twice under one path; its matches then come twice, and are told apart by ``row``.
    matches = fresh.withColumn("row", F.monotonically_increasing_id()).select("blob", "row", F.inline(found))
    so_far = Window.partitionBy("blob", "row", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.col("size")).over(so_far)
    spans = matches.select("blob", "rule", "counts", F.struct((end - F.col("size")).alias("start"), end.alias("end")).alias(
        "span")).where("counts").groupBy("blob", "rule").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    scanned = todo.select(F.col("new_blob").alias("blob"), "todo", F.inline(current)).where(
        "(todo & shiftleft(1, rule)) != 0").drop("todo")
    scanned.join(spans, ["blob", "rule"], "left").select("blob", "kind", "version", "spans").write.mode("append").parquet(
        ledger)

    findings = _read_ledger(spark, ledger).where("spans is not null").join(
        F.broadcast(spark.range(1).select(F.inline(current))), ["kind", "version"])
    findings = findings.select("blob", "rule", F.explode("spans").alias("span")).groupBy("blob").agg(F.sort_array(
        F.collect_set(F.struct("span.start", "rule", "span.end"))).alias("spans"))
    return salted_left_join(known, findings, "blob").select("path", "blob", F.coalesce(
        "spans", F.expr("cast(array() as array<struct<start:bigint,rule:int,end:bigint>>)")).alias("spans"))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the spans of the first three rules."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = scan_versions(docs, new_folder(spark, "ledger"))
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["rule"]], x["start"], x["end"])), ",")

    def count(rule: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["rule"] == rule)).cast("long").alias(f"n_{RULES[rule].kind}")

    return found.select(F.col("path").alias("doc_id"), *map(count, range(3)),
                        F.sha2(joined(F.filter("spans", lambda x: x["rule"] < 3)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
