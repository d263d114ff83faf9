"""City aliases.

Appointment and form records spell cities many ways (``BLR``, ``Banglore``,
``Secunderabad``, ``Poona``).  The rules below map them to ten canonical
cities.  They are tested in order and the first substring match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring rules: (substrings of the lower-cased city, canonical city).
CITY_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("bang", "beng", "blr"), "Bengaluru"),
    (("hyd", "secunder"), "Hyderabad"),
    (("chenn", "madras"), "Chennai"),
    (("mumb", "bomb", "thane"), "Mumbai"),
    (("pune", "poona"), "Pune"),
    (("delhi", "gurg", "noida"), "Delhi"),
    (("kolk", "calc"), "Kolkata"),
    (("ahmed", "amdavad"), "Ahmedabad"),
    (("coimb", "kovai"), "Coimbatore"),
    (("vijay", "bezaw"), "Vijayawada"),
)

# Values that stand for "no city".
NO_CITY_VALUES: tuple[str, ...] = ("", "#n/a", "0", "others", "other")

OTHER_CITY = "Other"


def normalize_city(c, rules=CITY_RULES, other: str = OTHER_CITY) -> Column:
    """Canonical city for raw text; unknown text is kept trimmed."""
    raw = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(raw)
    low = F.lower(trimmed)
    expr = F.when(raw.isNull() | low.isin(*NO_CITY_VALUES), F.lit(other))
    for needles, city in rules:
        cond = None
        for needle in needles:
            hit = low.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(city))
    return expr.otherwise(trimmed)


def city_code(c, other: str = OTHER_CITY) -> Column:
    """Three-letter code of a canonical city; ``OTH`` for Other."""
    city = F.col(c) if isinstance(c, str) else c
    return F.when(city == other, F.lit("OTH")).otherwise(F.upper(F.left(city, F.lit(3))))
