"""Lead cleaning, conforming and deduplication.

A lead is an enquiry of one phone on one calendar day.  Raw form records come
from several feeds (web forms, landing pages, affiliates, the app, digital
journeys, referrals and in-app loan requests), with repeats, late arrivals and
masked phones.  These operators turn them into lead events and then into one
lead per phone and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.forms import (FORM_KEYS, city_field, intent, lead_source_rule,
                                      payload, payload_fields, text_field)
from leadlens.functions.phones import phone_key
from leadlens.operators.ranking import first_per_key, flag

DEFAULT_AS_OF = dt.date(2024, 6, 30)

# Feeds whose records are web-form style, and those that come from the app.
WEB_FEEDS: tuple[str, ...] = ("web_form", "landing_page", "affiliate", "journey")
APP_FEEDS: tuple[str, ...] = ("app", "app_request", "referral")

# Feed strength for precedence: a weaker feed only adds phone-days the
# stronger ones lack (1 is strongest).
FEED_TIERS: Mapping[str, int] = {
    "landing_page": 1, "web_form": 2, "affiliate": 3, "journey": 4,
    "app": 5, "app_request": 6, "referral": 7,
}

# Journey leads arrive under this source; they are reported as google search
# with the journey as their campaign.
JOURNEY_SOURCE = "digital-journey"

EVENT_COLUMNS: tuple[str, ...] = (
    "record_id", "feed", "phone", "lead_ts", "lead_date", "lead_source", "medium",
    "campaign", "city", "cta_id", "gclid", "landing_url", "applicant_name",
)


DAILY_COLUMNS: tuple[str, ...] = (
    "phone", "lead_date", "record_id", "lead_ts", "feed", "lead_source", "campaign", "city", "max_cta_id",
)


def _lit_date(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def form_events(forms: DataFrame) -> DataFrame:
    """Flatten form payloads into lead events, one per input row.

    The JSON payload is parsed once per row.  ``phone`` is the phone key of the
    record's phone, else of the payload's OTP-verified phone.  ``campaign`` is
    the lower-cased trimmed UTM campaign, ``cta_id`` the form intent (-1 when
    blank) and ``lead_source`` follows ``lead_source_rule``.
    """
    v, found = F.col("_v"), F.col("_fields")
    parsed = forms.withColumn("_v", payload("data")).withColumn("_fields", payload_fields(v))
    fields = {k: text_field(v, found, k) for k in FORM_KEYS}
    out = parsed.select(
        "record_id", "feed", "phone_token", "created_at", "loaded_at",
        F.col("source").alias("record_source"), F.col("lead_source").alias("record_lead_source"),
        "assigned_to", F.col("phone").alias("raw_phone"),
        v.isNotNull().alias("payload_ok"),
        city_field(v, found).alias("city"),
        *[fields[k].alias(f"d_{k}") for k in FORM_KEYS],
    )
    return out.select(
        "record_id", "feed",
        F.coalesce(phone_key("raw_phone"), phone_key("d_otp_verified_phone")).alias("phone"),
        "phone_token",
        F.col("created_at").alias("lead_ts"),
        F.to_date("created_at").alias("lead_date"),
        "loaded_at",
        lead_source_rule(F.col("d_source"), F.col("d_utm_source"), F.col("record_lead_source"),
                         F.col("d_unbounce_url")).alias("lead_source"),
        F.col("d_utm_medium").alias("medium"),
        F.lower(F.trim("d_utm_campaign")).alias("campaign"),
        "city",
        intent("d_cta_id").alias("cta_id"),
        F.col("d_gclid").alias("gclid"),
        F.col("d_unbounce_url").alias("landing_url"),
        F.col("d_applicant_name").alias("applicant_name"),
        "record_source", "record_lead_source", "assigned_to", "raw_phone", "payload_ok",
        F.col("d_duplicate").alias("duplicate"),
        F.col("d_loan_type").alias("journey_loan_type"),
        F.col("d_is_digital").alias("is_digital"),
        F.col("d_address_done").alias("address_done"),
        F.col("d_journey_status").alias("journey_status"),
    )


def parse_forms(forms: DataFrame, distinct: bool = True) -> DataFrame:
    """Lead events with one row per record id.

    Repeated deliveries of a record are identical, so ``distinct=False`` may be
    used by consumers whose result does not depend on multiplicity (minimum,
    maximum, distinct counts); it saves a shuffle.
    """
    events = form_events(forms)
    return events.dropDuplicates(["record_id"]) if distinct else events


def phone_rows(forms: DataFrame) -> DataFrame:
    """Raw and cleaned phone of every form row (repeats stay repeated)."""
    return forms.select("record_id", F.col("phone").alias("raw_phone"),
                        phone_key("phone").alias("phone_clean"))


def max_intent(events: DataFrame) -> DataFrame:
    """Highest intent per phone, day and source, before any deduplication."""
    return (events.filter(F.col("phone").isNotNull())
                  .groupBy("phone", "lead_date", "lead_source")
                  .agg(F.max("cta_id").alias("max_cta_id"),
                       F.count_distinct("record_id").alias("n_records")))


def dedup_daily(events: DataFrame, as_of=DEFAULT_AS_OF,
                extra: Sequence[str] = ()) -> DataFrame:
    """One lead per phone and day before ``as_of``.

    The earliest submission wins (ties: feed name, then record id).  Its
    ``max_cta_id`` is the day's highest intent for the kept row's source, so a
    later submission can lift the intent of an earlier one.  Both steps are
    aggregations, combined map-side before their shuffles.
    """
    keep = ["campaign", "city", *extra]
    e = events.filter(F.col("phone").isNotNull() & (F.col("lead_date") < _lit_date(as_of)))
    per_source = (e.groupBy("phone", "lead_date", "lead_source")
                   .agg(F.min(F.struct("lead_ts", "feed", "record_id", *keep)).alias("f"),
                        F.max("cta_id").alias("max_cta_id")))
    pick = F.struct(F.col("f.lead_ts").alias("lead_ts"), F.col("f.feed").alias("feed"),
                    F.col("f.record_id").alias("record_id"), F.col("lead_source"),
                    *[F.col(f"f.{k}").alias(k) for k in keep], F.col("max_cta_id"))
    daily = per_source.groupBy("phone", "lead_date").agg(F.min(pick).alias("k"))
    return daily.select("phone", "lead_date", "k.record_id", "k.lead_ts", "k.feed",
                        "k.lead_source", *[f"k.{c}" for c in keep], "k.max_cta_id")


def account_by_token(accounts: DataFrame, require_phone: bool) -> DataFrame:
    """The account of each phone token with the smallest user id."""
    a = accounts.select("phone_token", "user_id", "city_id",
                        phone_key("phone").alias("account_phone"))
    a = a.filter(F.col("phone_token").isNotNull())
    if require_phone:
        a = a.filter(F.col("account_phone").isNotNull())
    return first_per_key(a, ["phone_token"], [("user_id", "asc")])


def identity_unmask(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve masked phone tokens of form records to clear phones.

    The token table is the app's account table; the match is exact and the
    account with the smallest user id wins.  This replaces a per-row
    decryption function with a join that Spark distributes.
    """
    recs = (forms.filter(phone_key("phone").isNull() & F.col("phone_token").isNotNull())
                 .select("record_id", "phone_token").dropDuplicates(["record_id"]))
    acc = account_by_token(accounts, require_phone=True)
    out = recs.join(acc, "phone_token", "left")
    return out.select("record_id", "phone_token", F.col("account_phone").alias("phone"),
                      flag(F.col("account_phone").isNotNull()).alias("matched"))


def resolve_phones(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill missing event phones from the account holding the same token."""
    acc = account_by_token(accounts, require_phone=True).select(
        "phone_token", F.col("account_phone").alias("_token_phone"))
    return (events.join(acc, "phone_token", "left")
                  .withColumn("phone", F.coalesce("phone", "_token_phone"))
                  .drop("_token_phone"))


def phone_installs(installs: DataFrame, accounts: DataFrame) -> DataFrame:
    """App install events with the installing account's phone key."""
    acc = accounts.select("user_id", phone_key("phone").alias("phone"))
    return (installs.join(acc, "user_id", "inner")
                    .filter(F.col("phone").isNotNull()))


def conform_feeds(events: DataFrame, installs: DataFrame, accounts: DataFrame) -> DataFrame:
    """One lead-event table with feed priorities.

    Priority 1 is a referral, 3 an app or in-app request lead whose phone had
    no app install on or before the lead day (an unpaid app lead), 2 anything
    else.  Journey leads are renamed to google with the journey as campaign.
    """
    first_install = (phone_installs(installs, accounts)
                     .groupBy("phone").agg(F.min(F.to_date("install_ts")).alias("_first_install")))
    e = events.filter(F.col("phone").isNotNull()).join(first_install, "phone", "left")
    journey = F.lower(F.trim("lead_source")) == JOURNEY_SOURCE
    no_install = F.col("_first_install").isNull() | (F.col("_first_install") > F.col("lead_date"))
    priority = (F.when(F.col("feed") == "referral", 1)
                 .when(F.col("feed").isin("app", "app_request") & no_install, 3)
                 .otherwise(2))
    return (e.withColumn("campaign", F.when(journey, F.lit(JOURNEY_SOURCE)).otherwise(F.col("campaign")))
             .withColumn("lead_source", F.when(journey, F.lit("google")).otherwise(F.col("lead_source")))
             .withColumn("priority", priority)
             .drop("_first_install"))


def leads_from_accounts(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Leads from referral codes and in-app loan requests.

    The phone comes from the record, else from the account holding its token
    (smallest user id), which also gives the city id.
    """
    recs = (forms.filter(F.col("feed").isin("referral", "app_request"))
                 .dropDuplicates(["record_id"])
                 .select("record_id", "feed", "phone_token", "created_at",
                         phone_key("phone").alias("own_phone")))
    acc = account_by_token(accounts, require_phone=False)
    out = recs.join(acc, "phone_token", "left")
    out = out.withColumn("phone", F.coalesce("own_phone", "account_phone")).filter(F.col("phone").isNotNull())
    return out.select(
        "record_id", "phone", F.col("created_at").alias("lead_ts"),
        F.to_date("created_at").alias("lead_date"),
        F.when(F.col("feed") == "referral", F.lit("Referral")).otherwise(F.lit("app_request")).alias("lead_source"),
        "city_id")


def leads_from_calls(calls: DataFrame, numbers: DataFrame) -> DataFrame:
    """Inbound sales calls that count as leads.

    A call counts when it was not passed on to support and either dialled a
    tracked number or was passed from support.  The dialled number gives the
    city and source; the source defaults to ``support``.
    """
    nums = numbers.select("dialled_number", F.col("type").alias("_type"),
                          F.col("city").alias("_city"), F.col("source").alias("_source"))
    c = calls.filter((F.lower(F.trim("direction")) == "inbound") & (F.lower(F.trim("queue")) == "sales"))
    c = c.filter(F.col("transferred_to").isNull() | (F.lower(F.trim("transferred_to")) != "support"))
    c = c.join(nums, "dialled_number", "left")
    c = c.filter((F.col("_type") == "tracked") | (F.lower(F.trim("transferred_from")) == "support"))
    c = c.withColumn("phone", phone_key("phone")).filter(F.col("phone").isNotNull())
    return c.select("call_id", "phone", F.col("call_ts").alias("lead_ts"),
                    F.to_date("call_ts").alias("lead_date"), "dialled_number",
                    F.col("_city").alias("city"),
                    F.coalesce("_source", F.lit("support")).alias("lead_source"))


def lead_stage(forms: DataFrame) -> DataFrame:
    """Furthest form step of each record, by web or app rules."""
    v = F.col("_v")

    def present(key):
        return F.coalesce(F.trim(F.try_variant_get(v, f"$.{key}", "string")) != "", F.lit(False))

    recs = forms.dropDuplicates(["record_id"]).select("record_id", "feed", payload("data").alias("_v"))
    otp = F.coalesce(F.lower(F.try_variant_get(v, "$.otp_verified", "string")) == "true", F.lit(False))
    web = (F.when(otp, "OTP Verified").when(present("loanstartingtime"), "Timeslot")
            .when(present("google_address"), "Address").when(present("scheme_name"), "Scheme")
            .otherwise("Phone"))
    app = (F.when(present("loan_amount"), "offer").when(present("google_address"), "address")
            .when(present("loanstartingtime"), "timeslot").otherwise("phone"))
    stage = F.when(F.col("feed").isin(*APP_FEEDS), app).otherwise(web)
    return recs.select("record_id", "feed", stage.alias("stage"))


def feed_precedence(events: DataFrame, tiers: Mapping[str, int] = FEED_TIERS) -> DataFrame:
    """Keep a record only if its feed is the strongest one of its phone-day."""
    tier = None
    for feed, t in tiers.items():
        tier = (F.when(F.col("feed") == feed, t) if tier is None else tier.when(F.col("feed") == feed, t))
    e = events.filter(F.col("phone").isNotNull()).withColumn("tier", tier.cast("int"))
    best = e.groupBy("phone", "lead_date").agg(F.min("tier").alias("_best"))
    return (e.join(best, ["phone", "lead_date"]).filter(F.col("tier") == F.col("_best"))
             .select("record_id", "phone", "lead_date", "feed", "tier"))


def lead_channel(source_col: str = "lead_source", priority_col: str = "priority"):
    """Reporting channel of a conformed lead."""
    s = F.lower(F.col(source_col))
    return (F.when(s.contains("website"), "website").when(F.col(priority_col) == 1, "referral")
             .when(s.contains("sms"), "sms").when(s.contains("google"), "google").otherwise(s))


def dedup_channel(conformed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lead master grain: one row per phone, day and channel.

    Within a channel the best priority wins, then the earliest time, then the
    record id.  App sources (other than facebook app campaigns, which keep
    their own source as type) then compete per phone, day and lead type, so a
    paid app lead displaces the unpaid one of the same day.
    """
    e = (conformed.filter(F.col("lead_date") < _lit_date(as_of))
                  .withColumn("channel", lead_channel()))
    order = [("priority", "asc"), ("lead_ts", "asc"), ("record_id", "asc")]
    per_channel = first_per_key(e, ["phone", "lead_date", "channel"], order)
    s = F.lower(F.col("lead_source"))
    is_app = F.coalesce(s.contains("app"), F.lit(False))
    lead_type = F.when(is_app & ~s.contains("fb"), F.lit("applead")).otherwise(s)
    typed = per_channel.withColumn("lead_type", lead_type)
    apps = first_per_key(typed.filter(is_app), ["phone", "lead_date", "lead_type"], order)
    others = typed.filter(~is_app)
    return others.unionByName(apps.select(*others.columns))


# Sources of paid campaigns and of the lender's own site, by parts of their names.
PAID_PARTS: tuple[str, ...] = ("google", "facebook", "fb", "youtube")
WEB_PARTS: tuple[str, ...] = ("website", "organic")


def archived_leads(archive: DataFrame) -> DataFrame:
    """Rows of the frozen lead archive, each archive id once, with phone and intent read as for live leads.

    The labels that an older campaign mapping gave them stay as they are.
    """
    return archive.dropDuplicates(["archive_id"]).select(
        F.col("archive_id").alias("lead_id"), phone_key("phone").alias("phone"), "lead_date", "lead_source", "campaign",
        "city", intent("cta_id").alias("max_cta_id"), "bucket", "channel_group", "search_bucket")


def merge_archive(live: DataFrame, archive: DataFrame,
                  displacing: Sequence[str] = (*PAID_PARTS, *WEB_PARTS)) -> DataFrame:
    """Archive rows from paid and web sources replace live rows of the same phone and day.

    Live rows whose phone-day appears among them are removed (an anti join on
    phone and day, so null keys do no harm), then the whole archive is appended.
    ``origin`` says where a row is from; columns that one side lacks are null.
    """
    source = F.lower("lead_source")
    displace = archive.where(F.greatest(*(source.contains(part) for part in displacing))).select(
        "phone", "lead_date").distinct()
    kept = live.join(displace, ["phone", "lead_date"], "left_anti")
    return kept.withColumn("origin", F.lit("live")).unionByName(archive.withColumn("origin", F.lit("archive")),
                                                                allowMissingColumns=True)


def first_seen(form_days: DataFrame, call_days: DataFrame) -> DataFrame:
    """New on the phone's first pooled lead date, else Repeat."""
    pool = (form_days.select("phone", "lead_date").unionByName(call_days.select("phone", "lead_date"))
                     .filter(F.col("phone").isNotNull()).distinct())
    w = Window.partitionBy("phone")
    out = pool.withColumn("first_seen", F.min("lead_date").over(w))
    return out.withColumn("lead_type", F.when(F.col("lead_date") == F.col("first_seen"), "New")
                          .otherwise("Repeat"))


def journey_flags(events: DataFrame, daily: DataFrame) -> DataFrame:
    """Latest same-day digital-journey record of each daily lead."""
    j = events.filter((F.col("feed") == "journey") & phone_key("raw_phone").isNotNull())
    j = j.withColumn("phone", phone_key("raw_phone"))
    latest = first_per_key(j, ["phone", "lead_date"], [("lead_ts", "desc"), ("record_id", "desc")],
                           ["record_id", "payload_ok", "journey_loan_type", "is_digital",
                            "address_done", "journey_status"])
    out = daily.select("phone", "lead_date").join(latest, ["phone", "lead_date"], "left")
    ok = F.col("payload_ok")

    def truthy(c):
        return F.when(ok, flag(F.lower(F.col(c)) == "true"))

    return out.select(
        "phone", "lead_date", F.col("record_id").alias("journey_record_id"),
        F.when(ok, F.lower(F.trim("journey_loan_type"))).alias("loan_type"),
        truthy("is_digital").alias("is_digital"),
        truthy("address_done").alias("address_done"),
        F.when(ok, flag(F.lower(F.trim("journey_status")) == "completed")).alias("journey_complete"))


def assignment_flags(forms: DataFrame, daily: DataFrame, offset: int = -1) -> DataFrame:
    """Whether an agent-assigned record exists on the lead day or the adjacent day.

    ``offset`` -1 looks at the day before, the way the lender's reports have
    always read "next day assignment".
    """
    assigned = (forms.filter(F.trim("assigned_to") != "")
                     .select(phone_key("phone").alias("phone"), F.to_date("created_at").alias("d"))
                     .filter(F.col("phone").isNotNull()).distinct())
    same = assigned.select("phone", F.col("d").alias("lead_date"), F.lit(1).alias("_same"))
    adj = assigned.select("phone", F.date_sub("d", offset).alias("lead_date"), F.lit(1).alias("_adj"))
    out = (daily.select("phone", "lead_date").join(same, ["phone", "lead_date"], "left")
                .join(adj, ["phone", "lead_date"], "left"))
    s = F.coalesce("_same", F.lit(0))
    a = F.coalesce("_adj", F.lit(0))
    return out.select("phone", "lead_date", s.alias("same_day_assign"), a.alias("adjacent_day_assign"),
                      F.greatest(s, a).alias("any_assign"))


def audit_missing_leads(events: DataFrame, landing_feed: str = "landing_page") -> DataFrame:
    """First lead per phone-day that the landing-page feed does not hold."""
    e = events.filter(F.col("phone").isNotNull())
    present = e.filter(F.col("feed") == landing_feed).select("phone", "lead_date").distinct()
    rest = e.filter(F.col("feed") != landing_feed).join(present, ["phone", "lead_date"], "left_anti")
    return first_per_key(rest, ["phone", "lead_date"], [("lead_ts", "asc"), ("record_id", "asc")],
                         ["record_id", "lead_ts", "feed", "lead_source"])


def audit_freshness(forms: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest submission and arrival, and the day's distinct leads, per feed."""
    today = F.to_date("created_at") == _lit_date(as_of)
    return (forms.groupBy("feed").agg(
        F.max("created_at").alias("last_created"),
        F.max("loaded_at").alias("last_loaded"),
        F.count_distinct(F.when(today, phone_key("phone"))).alias("today_leads"),
        F.count_distinct("record_id").alias("rows")))
