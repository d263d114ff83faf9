"""Form payloads.

Each form record carries a JSON text payload.  It is parsed once per row into
a variant and every field is read from that; a missing key reads as ``''``
while null or unparsable JSON reads every field as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys read as text by the lead jobs.
FORM_KEYS: tuple[str, ...] = (
    "applicant_name", "gclid", "otp_verified_phone", "source", "utm_source",
    "utm_medium", "utm_campaign", "unbounce_url", "cta_id", "duplicate",
    "loan_type", "is_digital", "address_done", "journey_status",
)

# Host of the lender's own landing pages; leads from it keep their form source.
OWN_SITE = "goldloan.example"


def payload(c: str = "data") -> Column:
    return F.try_parse_json(F.col(c))


def payload_fields(v: Column) -> Column:
    """The text of all ``FORM_KEYS`` and the city as one struct, read in a single pass over the payload."""
    texts = ", ".join(f"{key}: string" for key in FORM_KEYS)
    return F.try_variant_get(v, "$", f"struct<{texts}, city: variant>")


def text_field(v: Column, fields: Column, key: str) -> Column:
    """Text of one key: '' when missing, null when the payload is unreadable."""
    return F.when(v.isNotNull(), F.coalesce(fields[key], F.lit("")))


def city_field(v: Column, fields: Column) -> Column:
    """City is an id string or an object holding ``value``."""
    return F.when(v.isNotNull(), F.coalesce(
        F.try_variant_get(fields["city"], "$.value", "string"),
        F.try_variant_get(fields["city"], "$", "string"),
        F.lit("")))


def intent(c) -> Column:
    """Form intent (cta_id) as an integer; blank, '-' or junk count as -1."""
    raw = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.trim(raw).try_cast("int"), F.lit(-1))


def lead_source_rule(form_source: Column, utm_source: Column, column_source: Column,
                     landing_url: Column, own_site: str = OWN_SITE) -> Column:
    """Source of a form lead.

    The payload's source wins when it mentions the website and the UTM source
    does not mention google; else the record's lead_source column when the UTM
    source is empty and the page is not the lender's own; else the UTM source.
    """
    src = F.lower(form_source)
    utm = F.lower(utm_source)
    website_form = src.contains("website") & ~utm.contains("google")
    off_site_blank_utm = (utm_source == "") & ~F.lower(landing_url).contains(own_site)
    return (F.when(website_form, form_source)
             .when(off_site_blank_utm, column_source)
             .otherwise(utm_source))
