"""App-install attribution.

Installs come from the app's attribution feed per device; an install is tied
to a person through the app account that made it.  These operators decide
which app leads were paid (preceded by a campaign install), whether the app or
another channel gets credit, and which touches preceded the install.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.phones import phone_key
from leadlens.operators.ranking import first_per_key, flag, micros
from leadlens.operators.temporal import asof_join

PREINSTALL_DAYS = 14


def install_identity(installs: DataFrame, accounts: DataFrame) -> DataFrame:
    """First install and city list per device, user, channel and campaign, with the phone.

    Organic installs are left out; ``uac`` campaigns are keyed by their id.
    The city list is the sorted distinct cities of the group (a small set:
    the raw aliases of one device's campaign events).
    """
    i = installs.filter(F.lower(F.trim("campaign")) != "organic")
    key = F.when(F.lower("campaign").contains("uac"), F.col("campaign_id")).otherwise(F.col("campaign"))
    g = (i.withColumn("campaign_key", key)
          .groupBy("device_id", "user_id", "channel", "campaign_key")
          .agg(F.min("install_ts").alias("first_install"),
               F.array_join(F.array_sort(F.collect_set("city")), " / ").alias("cities")))
    acc = accounts.select("user_id", phone_key("phone").alias("phone")).filter(F.col("phone").isNotNull())
    acc = first_per_key(acc, ["user_id"], [("phone", "asc")])
    return g.join(acc, "user_id", "inner").select("device_id", "user_id", "channel", "campaign_key",
                                                  "first_install", "cities", "phone")


def app_leads(events: DataFrame) -> DataFrame:
    """App feed lead events that are not flagged as duplicates, with a phone."""
    return events.filter((F.col("feed") == "app") & (F.coalesce(F.col("duplicate"), F.lit("")) != "1")
                         & F.col("phone").isNotNull())


def paid_split(app_events: DataFrame, identity: DataFrame) -> DataFrame:
    """One app lead per phone-day; paid when a campaign install came on or before that day."""
    leads = first_per_key(app_events, ["phone", "lead_date"], [("lead_ts", "asc"), ("record_id", "asc")],
                          ["record_id", "lead_ts"])
    inst = identity.withColumn("d", F.to_date("first_install"))
    inst = first_per_key(inst, ["phone", "d"], [("first_install", "desc"), ("campaign_key", "asc")],
                         ["campaign_key"])
    m = asof_join(leads, inst, "phone", "phone", "lead_date", "d", [F.col("campaign_key")], out="m")
    return m.select("phone", "lead_date", "lead_ts", "record_id", flag(F.col("m").isNotNull()).alias("paid"),
                    F.col("m.campaign_key").alias("campaign"))


def app_vs_other_credit(identity: DataFrame, events: DataFrame) -> DataFrame:
    """Credit the app when its lead came before any other channel's latest lead."""
    inst = identity.groupBy("phone").agg(F.min("first_install").alias("install"))
    e = events.filter(F.col("phone").isNotNull()).join(inst.select("phone"), "phone", "left_semi")
    e = e.join(inst, "phone")
    agg = e.groupBy("phone").agg(
        F.max(F.when((F.col("feed") == "app") & (F.col("lead_ts") >= F.col("install")), F.col("lead_ts"))).alias("app_lead"),
        F.max(F.when(F.col("feed") != "app", F.col("lead_ts"))).alias("other_lead"))
    out = inst.join(agg, "phone", "left")
    credit = F.col("app_lead").isNotNull() & (F.col("other_lead").isNull() | (F.col("app_lead") < F.col("other_lead")))
    return out.select("phone", "install", "app_lead", "other_lead", flag(credit).alias("app_credit"))


def preinstall_touches(identity: DataFrame, touches: DataFrame, days: int = PREINSTALL_DAYS) -> DataFrame:
    """Non-app touches in the ``days`` before each install, per source.

    Each install row is expanded into the ``days + 1`` calendar days its
    window spans (a fixed fan-out) and joined to touches on phone and day; the
    exact time bounds are applied after the join.
    """
    keys = ["device_id", "user_id", "channel", "campaign_key"]
    t = (touches.filter(~F.col("touch_source").contains("app"))
                .select("phone", "touch_ts", "touch_source").distinct()
                .withColumn("d", F.to_date("touch_ts")))
    inst = identity.withColumn("_lo", F.col("first_install") - F.expr(f"INTERVAL {days} DAYS"))
    inst = inst.withColumn("d", F.explode(F.sequence(F.to_date("_lo"), F.to_date("first_install"))))
    j = inst.join(t, ["phone", "d"]).filter((F.col("touch_ts") >= F.col("_lo"))
                                            & (F.col("touch_ts") <= F.col("first_install")))
    per = j.groupBy(*keys, "touch_source").agg(F.max("touch_ts").alias("last_touch_ts"))
    w = Window.partitionBy(*keys)
    ts_type = per.schema["last_touch_ts"].dataType
    latest = F.min(F.struct((-micros(F.col("last_touch_ts"), ts_type)).alias("t"),
                            F.col("touch_source").alias("s"))).over(w)
    trail = F.array_join(F.array_sort(F.collect_set("touch_source").over(w)), " > ")
    out = per.withColumn("_latest", latest).withColumn("trail", trail)
    return out.select(*keys, "touch_source", "last_touch_ts",
                      flag(F.col("_latest.s") == F.col("touch_source")).alias("is_latest"), "trail")
