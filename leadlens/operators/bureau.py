"""Credit-bureau segmentation of leads.

Tradelines are a person's bureau accounts.  Two models are offered:

* the history model: credit history strictly before each lead, renewals of
  gold loans removed, a gold-share segment and gold loans taken in the 30
  days after the lead;
* the flag model: prior exposure, affluence, the gold-share band, the next
  rival loans, a profile and what the lead did next.

Every look-back or look-ahead is a window over a per-person timeline with one
row per person and day (tradeline days and lead days unioned), so the work per
person grows with the number of days, never with leads times tradelines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.amounts import parse_number
from leadlens.functions.dates import parse_day
from leadlens.functions.phones import phone_key
from leadlens.operators.ranking import first_per_key, flag
from leadlens.operators.temporal import asof_join
from leadlens.sources.scratch import stage

GOLD_TYPE = "191"
# Loan types that substitute for a gold loan (personal, consumer, two-wheeler
# and similar unsecured or small-ticket credit).
SUBSTITUTE_TYPES: tuple[str, ...] = ("5", "121", "123", "175", "176", "177", "179", "184", "185",
                                     "187", "189", "220", "225", "228")
LENDER_CLASSES: tuple[str, ...] = ("PVT", "PUB", "NBF")
OTHER_LENDER = "Others"
OPEN_CLOSE_DATE = dt.date(2030, 1, 1)     # close date of a line still open
EXPONENT_AMOUNT = 1_000_000.0             # amounts printed in exponent form
RENEWAL_DAYS = 3
POST_LEAD_DAYS = 30
# Affluent credit: these types always, or these types above an amount.
AFFLUENT_TYPES: tuple[str, ...] = ("213", "58", "187", "195", "221")
AFFLUENT_AMOUNTS: tuple[tuple[str, float], ...] = (("47", 100000.0), ("189", 30000.0), ("123", 500000.0))


# Columns of a tradeline extract, all text but the pull date.
TRADELINE_COLUMNS: tuple[str, ...] = ("person_id", "account_no", "lender_class", "account_type", "open_raw",
                                      "close_raw", "amount_raw", "balance_raw", "arrears_raw", "pulled_on")


def _as_text(c: Column, dtype) -> Column:
    """Text of a column; numbers go through an exact decimal so no exponent form appears."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("decimal(38,2)").cast("string")
    if isinstance(dtype, T.NumericType):
        return c.cast("decimal(38,0)").cast("string")
    return c.cast("string")


def union_snapshots(*extracts: DataFrame) -> DataFrame:
    """Merge bureau extracts whose columns arrive with different types.

    Every column is read as text in the tradeline layout (the pull date as a
    date).  A person id stored as a number is repaired through an exact
    decimal and its last ten digits are kept, which drops a country code
    that a numeric export glued on.  Columns an extract lacks are null.
    """
    parts = []
    for e in extracts:
        cols = []
        for name in TRADELINE_COLUMNS:
            if name not in e.columns:
                cols.append(F.lit(None).cast("date" if name == "pulled_on" else "string").alias(name))
                continue
            dtype = e.schema[name].dataType
            c = F.col(name)
            if name == "pulled_on":
                c = c.cast("date")
            elif name == "person_id" and isinstance(dtype, T.NumericType):
                c = F.right(_as_text(c, dtype), F.lit(10))
            else:
                c = _as_text(c, dtype)
            cols.append(c.alias(name))
        parts.append(e.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lender() -> Column:
    known = F.upper(F.trim("lender_class"))
    return F.when(known.isin(*LENDER_CLASSES), known).otherwise(F.lit(OTHER_LENDER))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Tradelines of the text extract with their proper types, for everyone."""
    amount = (F.when(F.trim("amount_raw") == "", F.lit(0.0))
               .when(F.lower("amount_raw").contains("e"), F.lit(EXPONENT_AMOUNT))
               .otherwise(parse_number("amount_raw")))
    return lines.select(
        F.trim("person_id").alias("person"), "account_no", F.trim("account_type").alias("account_type"),
        _lender().alias("lender"), parse_day("open_raw").alias("open_date"),
        F.coalesce(parse_day("close_raw"), F.lit(OPEN_CLOSE_DATE)).alias("close_date"), amount.alias("amount"), "pulled_on")


def typed_extract(extract: DataFrame) -> DataFrame:
    """Tradelines of the second supplier in the columns of ``typed_lines``.

    The person arrives as a floating-point number, often with a country code in front.
    """
    person = F.right(F.col("customer_no").cast("decimal(38,0)").cast("string"), F.lit(10))
    return extract.select(
        person.alias("person"), "account_no", F.col("account_type").cast("string").alias("account_type"),
        _lender().alias("lender"), "open_date", F.coalesce("close_date", F.lit(OPEN_CLOSE_DATE)).alias("close_date"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"), "pulled_on")


def unusable(lines: DataFrame) -> DataFrame:
    """``lines`` with the ``reason`` why a line can't be used: no valid person, or no account number."""
    return lines.withColumn("reason", F.when(phone_key("person").isNull(), "person").when(
        F.coalesce(F.trim("account_no"), F.lit("")) == "", "account"))


def latest_accounts(lines: DataFrame) -> DataFrame:
    """Each account as the line pulled last has it.

    ``lines`` are typed lines with their ``supplier``.  Of lines pulled on the
    same day, those of ``extract`` come before those of ``lines``, then the
    smallest type, lender, dates and amount.  ``pulls`` counts the days on which
    the account was pulled.  The latest state of each day is found first, so
    repeated lines combine before they are shuffled.
    """
    account = ["person", "account_no"]
    state = ["account_type", "lender", "open_date", "close_date", "amount"]
    daily = first_per_key(lines, [*account, "pulled_on"], [(name, "asc") for name in ("supplier", *state)],
                          [*state, "supplier"])
    latest = daily.groupBy(*account).agg(F.max_by(F.struct(*state, "pulled_on", "supplier"), "pulled_on").alias("last"),
                                         F.count("pulled_on").alias("pulls"))
    return latest.select(*account, "last.*", "pulls")


def clean(lines: DataFrame, lead_phones: DataFrame) -> DataFrame:
    """Typed, deduplicated tradelines of people with leads."""
    people = lead_phones.select(F.col("phone").alias("person")).distinct()
    return typed_lines(lines).drop("pulled_on").withColumn("is_gold", flag(F.col("account_type") == GOLD_TYPE)).join(
        people, "person", "left_semi").distinct()


def renewals(cleaned: DataFrame, days: int = RENEWAL_DAYS) -> DataFrame:
    """Drop gold renewals and merge same-day gold loans per lender.

    A line is a renewal when a gold line of the same person closed 0 to
    ``days`` days before it opened.  The closing days are expanded into the
    days they renew (a fixed fan-out of ``days + 1``) and matched by an
    equi-join, instead of a band self-join.
    """
    renew_days = (cleaned.filter((F.col("is_gold") == 1) & F.col("close_date").isNotNull())
                  .select("person", F.explode(F.sequence(F.col("close_date"),
                                                         F.date_add("close_date", days))).alias("open_date"))
                  .distinct().withColumn("_renew", F.lit(1)))
    tagged = cleaned.join(renew_days, ["person", "open_date"], "left").withColumn(
        "renewal", F.coalesce("_renew", F.lit(0))).drop("_renew")
    cols = ["person", "account_type", "lender", "open_date", "close_date", "amount", "n_lines", "is_gold", "renewal"]
    dated_gold = (F.col("is_gold") == 1) & F.col("open_date").isNotNull()
    gold = (tagged.filter(dated_gold & (F.col("renewal") == 0))
                  .groupBy("person", "open_date", "lender")
                  .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_lines"),
                       F.max("close_date").alias("close_date"))
                  .select("person", F.lit(GOLD_TYPE).alias("account_type"), "lender", "open_date",
                          "close_date", "amount", "n_lines", F.lit(1).alias("is_gold"), F.lit(0).alias("renewal")))
    rest = tagged.filter(~dated_gold).withColumn("n_lines", F.lit(1).cast("bigint")).select(*cols)
    return gold.select(*cols).unionByName(rest)


def _timeline(leads: DataFrame, days: DataFrame, value_cols: Sequence[str], lead_first: bool) -> DataFrame:
    """Union lead days and per-person day rows into one ordered timeline.

    ``lead_first`` orders a lead before same-day rows (strictly-before
    look-backs); otherwise after them (on-or-before look-backs).
    """
    lead_side = 0 if lead_first else 2
    l = leads.select(F.col("phone").alias("person"), F.col("lead_date").alias("d"),
                     F.lit(lead_side).alias("_side"), *[F.lit(None).cast(days.schema[c].dataType).alias(c)
                                                        for c in value_cols])
    r = days.select("person", "d", F.lit(1).alias("_side"), *value_cols)
    return l.unionByName(r).withColumn("_dn", F.unix_date("d"))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _running(u: DataFrame) -> Window:
    return (Window.partitionBy("person").orderBy("_dn", "_side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _lead_rows(u: DataFrame, lead_first: bool) -> Column:
    return F.col("_side") == (0 if lead_first else 2)


def history(leads: DataFrame, renewed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Credit history strictly before each lead."""
    sub = F.col("account_type").isin(*SUBSTITUTE_TYPES)
    gold = F.col("is_gold") == 1
    r = renewed.filter(F.col("open_date").isNotNull()).withColumn("d", F.col("open_date"))
    per_day = r.groupBy("person", "d").agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag(sub)).alias("subs"), F.max(flag(gold)).alias("gold"),
        *[F.max(flag(gold & (F.col("lender") == l))).alias(f"g_{l.lower()}") for l in LENDER_CLASSES],
        F.max(flag(gold & (F.col("lender") == OTHER_LENDER))).alias("g_oth"))
    vals = ["n", "subs", "gold", "g_pvt", "g_pub", "g_nbf", "g_oth"]
    u = _timeline(leads, per_day.withColumn("od", F.col("d")), vals + ["od"], lead_first=True)
    w = _running(u)
    u = u.select("person", "d", "_side", *[F.sum(c).over(w).alias(c) for c in vals],
                 F.min("od").over(w).alias("first_credit"), F.max("od").over(w).alias("last_credit"))
    h = u.filter(_lead_rows(u, True))
    scrubbed = cleaned.select("person").distinct().withColumn("scrubbed", F.lit(1))
    out = (leads.select("phone", "lead_date")
                .join(h.select(F.col("person").alias("phone"), F.col("d").alias("lead_date"), "first_credit",
                               "last_credit", *vals), ["phone", "lead_date"], "left")
                .join(scrubbed.withColumnRenamed("person", "phone"), "phone", "left"))
    return out.select("phone", "lead_date", F.coalesce("scrubbed", F.lit(0)).alias("scrubbed"),
                      "first_credit", "last_credit", _zero("n").alias("lines"), _zero("gold").alias("gold_dates"),
                      _zero("subs").alias("substitutes"), _zero("g_pvt").alias("gold_pvt"), _zero("g_pub").alias("gold_pub"),
                      _zero("g_nbf").alias("gold_nbf"), _zero("g_oth").alias("gold_oth"))


def segment(hist: DataFrame) -> DataFrame:
    """Segment by the share of gold among gold and substitute credit."""
    g = F.col("gold_dates")
    total = g + F.col("substitutes")
    share = F.when(total > 0, g / total)
    seg = (F.when(F.col("scrubbed") == 0, "Not Scrubbed").when(F.col("lines") == 0, "NTC")
            .when(g == 0, "NTGL").when(share < 0.3, "LIGHT").when(share < 0.7, "MEDIUM").otherwise("HEAVY"))
    return hist.select("phone", "lead_date", share.alias("gold_share"), seg.alias("segment"))


def lender_affinity(hist: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Lender class with over ``threshold`` of the prior gold dates, else MIXED."""
    g = F.col("gold_dates")
    expr = F.when(g == 0, F.lit(None).cast("string"))
    for col, label in (("gold_pvt", "PVT"), ("gold_pub", "PUB"), ("gold_nbf", "NBF"), ("gold_oth", OTHER_LENDER)):
        expr = expr.when(F.col(col) / g > threshold, F.lit(label))
    return hist.select("phone", "lead_date", expr.otherwise(F.lit("MIXED")).alias("institute"))


def post_lead_loans(leads: DataFrame, renewed: DataFrame, days: int = POST_LEAD_DAYS) -> DataFrame:
    """Non-renewal gold loans opened 1 to ``days`` days after each lead."""
    g = renewed.filter((F.col("is_gold") == 1) & (F.col("renewal") == 0) & F.col("open_date").isNotNull())
    per_day = g.groupBy("person", F.col("open_date").alias("d")).agg(
        F.count(F.lit(1)).alias("t"),
        *[F.sum(flag(F.col("lender") == l)).alias(f"p_{l.lower()}") for l in LENDER_CLASSES],
        F.sum(flag(F.col("lender") == OTHER_LENDER)).alias("p_oth"))
    vals = ["t", "p_pvt", "p_pub", "p_nbf", "p_oth"]
    u = _timeline(leads, per_day, vals, lead_first=True)
    w = Window.partitionBy("person").orderBy("_dn").rangeBetween(1, days)
    u = u.select("person", "d", "_side", *[F.sum(c).over(w).alias(c) for c in vals]).filter("_side = 0")
    out = leads.select("phone", "lead_date").join(
        u.select(F.col("person").alias("phone"), F.col("d").alias("lead_date"), *vals), ["phone", "lead_date"], "left")
    return out.select("phone", "lead_date", _zero("t").alias("post_total"), _zero("p_pvt").alias("post_pvt"),
                      _zero("p_pub").alias("post_pub"), _zero("p_nbf").alias("post_nbf"), _zero("p_oth").alias("post_oth"))


def dominant_lender(cleaned: DataFrame) -> DataFrame:
    """Most frequent lender class per person and its share of all lines.

    Ties go to the alphabetically first class.  The share divides by the
    person's total lines, so it never exceeds 1.
    """
    per = cleaned.groupBy("person", "lender").agg(F.count(F.lit(1)).alias("lines"))
    top = per.groupBy("person").agg(
        F.sum("lines").alias("total"),
        F.min(F.struct((-F.col("lines")).alias("neg_lines"), F.col("lender").alias("lender"))).alias("best"))
    lines = (-F.col("best.neg_lines")).cast("bigint")
    return top.select("person", F.col("best.lender").alias("lender"), lines.alias("lines"),
                      (lines / F.col("total")).alias("share"))


def prior_exposure(leads: DataFrame, cleaned: DataFrame, visits_completed: DataFrame) -> DataFrame:
    """Prior gold and substitute principal, own loan, rival gold and any credit."""
    sub = F.col("account_type").isin(*SUBSTITUTE_TYPES)
    gold = F.col("is_gold") == 1
    c = cleaned.filter(F.col("open_date").isNotNull())
    per_day = c.groupBy("person", F.col("open_date").alias("d")).agg(
        F.sum(F.when(gold, F.col("amount"))).alias("ga"), F.sum(F.when(sub, F.col("amount"))).alias("sa"),
        F.count(F.lit(1)).alias("n"), F.sum(flag(gold)).alias("g"))
    vals = ["ga", "sa", "n", "g"]
    u = _timeline(leads, per_day, vals, lead_first=True)
    w = _running(u)
    u = u.select("person", "d", "_side", *[F.sum(c).over(w).alias(c) for c in vals]).filter("_side = 0")
    own = visits_completed.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min("visit_date").alias("_first_loan"))
    out = (leads.select("phone", "lead_date")
                .join(u.select(F.col("person").alias("phone"), F.col("d").alias("lead_date"), *vals),
                      ["phone", "lead_date"], "left")
                .join(own, "phone", "left"))
    return out.select("phone", "lead_date", F.coalesce("ga", F.lit(0.0)).alias("gold_amount"),
                      F.coalesce("sa", F.lit(0.0)).alias("sub_amount"),
                      flag(F.col("_first_loan") < F.col("lead_date")).alias("own_loan"),
                      flag(F.col("g") > 0).alias("rival_gold"), flag(F.col("n") > 0).alias("any_credit"))


def affluence(leads: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Whether the person had affluent credit strictly before the lead."""
    t = F.col("account_type")
    cond = t.isin(*AFFLUENT_TYPES)
    for typ, amount in AFFLUENT_AMOUNTS:
        cond = cond | ((t == typ) & (F.col("amount") > amount))
    first = (cleaned.filter(cond & F.col("open_date").isNotNull()).groupBy("person")
                    .agg(F.min("open_date").alias("first_affluent")))
    out = leads.select("phone", "lead_date").join(first.withColumnRenamed("person", "phone"), "phone", "left")
    return out.select("phone", "lead_date", "first_affluent",
                      flag(F.col("first_affluent") < F.col("lead_date")).alias("affluent"))


def gold_frequency(leads: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Band by the gold share of distinct dated loans on or before the lead."""
    pairs = (cleaned.filter((F.col("amount") > 0) & F.col("open_date").isNotNull())
                    .select("person", F.col("open_date").alias("d"), "is_gold").distinct())
    per_day = pairs.groupBy("person", "d").agg(F.count(F.lit(1)).alias("p"), F.sum("is_gold").alias("gp"))
    u = _timeline(leads, per_day, ["p", "gp"], lead_first=False)
    w = _running(u)
    u = u.select("person", "d", "_side", F.sum("p").over(w).alias("p"), F.sum("gp").over(w).alias("gp"))
    u = u.filter("_side = 2")
    out = leads.select("phone", "lead_date").join(
        u.select(F.col("person").alias("phone"), F.col("d").alias("lead_date"), "p", "gp"), ["phone", "lead_date"], "left")
    p = F.coalesce("p", F.lit(0)).cast("bigint")
    gp = F.coalesce("gp", F.lit(0)).cast("bigint")
    share = gp / p
    band = (F.when(p == 0, "0").when(gp == 0, F.lit(None).cast("string")).when(share <= 0.3, "Light")
             .when(share <= 0.7, "Medium").otherwise("Heavy"))
    return out.select("phone", "lead_date", p.alias("pairs"), gp.alias("gold_pairs"), band.alias("band"))


def next_loan(leads: DataFrame, cleaned: DataFrame) -> DataFrame:
    """First rival gold loan and first loan of any type on or after the lead."""
    c = cleaned.filter(F.col("open_date").isNotNull())
    per_day = c.groupBy("person", F.col("open_date").alias("d")).agg(
        F.min(F.when(F.col("is_gold") == 1, F.col("lender"))).alias("gold_lender"),
        F.max(F.col("is_gold")).alias("has_gold"), F.min("account_type").alias("any_type"))
    keys = leads.select("phone", "lead_date").distinct()
    g = per_day.filter(F.col("has_gold") == 1)
    m1 = asof_join(keys, g, "phone", "person", "lead_date", "d", [F.col("d"), F.col("gold_lender")],
                   out="g", direction="forward")
    m2 = asof_join(keys, per_day, "phone", "person", "lead_date", "d", [F.col("d"), F.col("any_type")],
                   out="a", direction="forward")
    out = keys.join(m1, ["phone", "lead_date"], "left").join(m2, ["phone", "lead_date"], "left")
    return out.select("phone", "lead_date", F.col("g.d").alias("next_gold"),
                      F.col("g.gold_lender").alias("next_gold_lender"), F.col("a.d").alias("next_any"),
                      F.col("a.any_type").alias("next_any_type"))


def profile(exposure: DataFrame, affluent: DataFrame, scrubbed: DataFrame) -> DataFrame:
    """NTC, NTGL (affluent or not) or Non NTGL, with a coverage flag."""
    j = exposure.join(affluent.select("phone", "lead_date", "affluent"), ["phone", "lead_date"], "left")
    j = j.join(scrubbed, "phone", "left")
    own, rival, anyc, aff = (F.col(c) for c in ("own_loan", "rival_gold", "any_credit", "affluent"))
    prof = (F.when((own == 0) & (rival == 0) & (anyc == 0) & (aff == 0), "NTC")
             .when((anyc == 1) & (own == 0) & (rival == 0),
                   F.when(aff == 1, "NTGL - Affluent").otherwise("NTGL - Non Affluent"))
             .otherwise("Non NTGL"))
    return j.select("phone", "lead_date", prof.alias("profile"),
                    F.coalesce("scrubbed", F.lit(0)).alias("scrubbed"))


def scrubbed_people(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(F.col("person").alias("phone")).distinct().withColumn("scrubbed", F.lit(1))


def outcome(converted: DataFrame, nxt: DataFrame, exposure: DataFrame) -> DataFrame:
    """What the lead did next, in order of precedence."""
    j = (converted.select("phone", "lead_date", F.col("txn").alias("converted"))
                  .join(nxt, ["phone", "lead_date"], "left")
                  .join(exposure.select("phone", "lead_date", "own_loan"), ["phone", "lead_date"], "left"))
    rival = flag(F.col("next_gold").isNotNull())
    other = flag(F.col("next_any").isNotNull() & (F.col("next_any_type") != GOLD_TYPE))
    out = j.select("phone", "lead_date", "converted", rival.alias("rival_gold_after"),
                   other.alias("other_loan_after"), F.coalesce("own_loan", F.lit(0)).alias("other_flag"))
    tag = (F.when(F.col("converted") == 1, "Converted").when(F.col("rival_gold_after") == 1, "Rival Gold Loan")
            .when(F.col("other_loan_after") == 1, "Other Loan").otherwise("Not Seeking"))
    return out.withColumn("outcome", tag)


def gold_propensity(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """How likely each person's next loan after ``as_of`` is a gold loan.

    The score is the gold share of a person's earlier loans, drawn towards the
    average person's share.  The pull is learned from all histories (a
    beta-binomial model): the more often two loans of one person agree, the
    less history it takes to outweigh the average.  Each person counts once in
    the average, however many loans they have.  Scores use neither lines opened
    from ``as_of`` on nor close dates.
    """
    prior, gold = F.col("open_date") < F.lit(as_of), F.col("account_type") == GOLD_TYPE
    loan = ["person", "account_no", "account_type", "lender", "open_date", "amount"]
    loans = typed_lines(lines).where("open_date is not null").select(*loan, "close_date").distinct().groupBy(*loan).agg(
        F.count(F.lit(1)).alias("n_lines"))
    following = F.struct("open_date", flag(~F.coalesce(gold, F.lit(False))).alias("other"))
    people = loans.groupBy("person").agg(
        F.sum(F.when(prior, F.col("n_lines")).otherwise(0)).alias("prior_loans"),
        F.sum(F.when(prior & gold, F.col("n_lines")).otherwise(0)).alias("prior_gold"),
        F.count_if(prior).alias("n"), F.count_if(prior & gold).alias("g"), F.min(F.when(~prior, following)).alias("next"))
    people = stage(people, "loan_histories")
    # Whole millionths add up to the same sum in any order, so a rerun gives equal scores.
    pairs = F.col("g") * (F.col("g") - 1) / (F.col("n") * (F.col("n") - 1))
    total, share, agree = people.where("n > 1").agg(
        F.count(F.lit(1)), F.sum(F.round(F.col("g") / F.col("n") * 1_000_000).cast("long")),
        F.sum(F.round(pairs * 1_000_000).cast("long"))).first()
    mean = share / total / 1_000_000 if total else 0.5
    spread = mean * (1 - mean)
    likeness = (agree / total / 1_000_000 - mean ** 2) / spread if total and spread else 0.5
    pull = 1 / min(max(likeness, 0.01), 0.99) - 1
    return people.select("person", "prior_loans", "prior_gold", (1 - F.col("next.other")).cast("int").alias("next_gold"),
                         ((F.col("g") + pull * mean) / (F.col("n") + pull)).alias("score"))
