"""Free-text interruption causes mapped to eight standard categories.

A raw cause is lower-cased and stripped of every leading and trailing
Unicode whitespace character, then looked up as a whole string in the
vocabulary below. There is no prefix or fuzzy matching: the misspellings are
deliberate entries. A null or unlisted cause maps to "Unknown".

The lookup is a literal map, which Catalyst folds into the projection, so it
runs inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Cleaned cause spelling -> standard category (75 spellings, 8 categories).
CAUSE_VOCABULARY = {
    # Defective Equipment
    "defective equipment": "Defective Equipment",
    "defectiveequipment": "Defective Equipment",
    "8.0 defective equipment": "Defective Equipment",
    "defective equipment - jumper failure": "Defective Equipment",
    "defective equipment - line clash": "Defective Equipment",
    "defective equipment - oh equipment failure": "Defective Equipment",
    "defective equipment - ug equipment failure": "Defective Equipment",
    "defective equipment - zone substation": "Defective Equipment",
    # Vegetation
    "vegetation": "Vegetation",
    "vegeatation": "Vegetation",
    "trees": "Vegetation",
    "2.0 vegetation": "Vegetation",
    "vegetation - inside zone": "Vegetation",
    "vegetation - outside zone": "Vegetation",
    "vegetation - wind-blown debris - trees": "Vegetation",
    # Wildlife
    "wildlife": "Wildlife",
    "6.0 wildlife": "Wildlife",
    "wildlife - bird": "Wildlife",
    "wildlife - possum": "Wildlife",
    "wildlife - other": "Wildlife",
    # Adverse Weather
    "adverse weather": "Adverse Weather",
    "adverseweather": "Adverse Weather",
    "3.0 adverse weather": "Adverse Weather",
    "adverse weather - snow/ice": "Adverse Weather",
    "adverse weather - wind": "Adverse Weather",
    "adverse weather - wind-blown debris (not trees)": "Adverse Weather",
    "adverse environment": "Adverse Weather",
    "adverse environment - fire": "Adverse Weather",
    "adverse environment - land slippage": "Adverse Weather",
    "4.0 adverse environment": "Adverse Weather",
    "lighting": "Adverse Weather",
    "lightning": "Adverse Weather",
    "lightning - lightning strike": "Adverse Weather",
    # Third Party Interference
    "third party interference": "Third Party Interference",
    "thirdpartyinterference": "Third Party Interference",
    "third party": "Third Party Interference",
    "third-party interference": "Third Party Interference",
    "third_party": "Third Party Interference",
    "3rd party interference": "Third Party Interference",
    "5.0 third party interference": "Third Party Interference",
    "third party interference - dig in": "Third Party Interference",
    "third party interference - other": "Third Party Interference",
    "third party interference - overhead contact": "Third Party Interference",
    "third party interference - trees": "Third Party Interference",
    "third party interference - vandalism/theft": "Third Party Interference",
    "third party interference - vehicle damage": "Third Party Interference",
    "third party services - customer request": "Third Party Interference",
    "foreign interference": "Third Party Interference",
    "transpower": "Third Party Interference",
    # Planned
    "planned": "Planned",
    "planned interruption": "Planned",
    "planned outage": "Planned",
    "planned shutdown": "Planned",
    "11.0 planned shutdown": "Planned",
    "planned capital / maintenance outage": "Planned",
    "planned shutdown - capital works": "Planned",
    "planned shutdown - maintenance": "Planned",
    # Human Error
    "human error": "Human Error",
    "humanerror": "Human Error",
    "human element": "Human Error",
    "human error - load shedding - network load": "Human Error",
    "human error - potential switching error": "Human Error",
    "human error - potential workmanship": "Human Error",
    "human error - protection settings - incorrect/error": "Human Error",
    # Unknown
    "unknown": "Unknown",
    "cause unknown": "Unknown",
    "causeunknown": "Unknown",
    "unknown cause": "Unknown",
    "9.0 cause unknown": "Unknown",
    "other": "Unknown",
    "other cause": "Unknown",
    "unknown - cursory patrolled - cause unknown": "Unknown",
    "unknown - data quality": "Unknown",
    "unknown - not patrolled - cause unknown": "Unknown",
    "unknown - operational patrolled - cause unknown": "Unknown",
}

CATEGORIES = tuple(dict.fromkeys(CAUSE_VOCABULARY.values()))

# Every character Python's str.isspace() accepts (tab, newline, no-break
# space, em space, ideographic space, ...), derived by rule rather than listed.
UNICODE_WHITESPACE = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace()
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cause_key(cause: Column | str) -> Column:
    """Lower-case, then strip all leading/trailing Unicode whitespace."""
    return F.btrim(F.lower(_col(cause)), F.lit(UNICODE_WHITESPACE))


def _vocabulary_map(vocabulary: dict[str, str]) -> Column:
    """The vocabulary as one map literal, built from two array literals."""
    return F.map_from_arrays(F.lit(list(vocabulary.keys())), F.lit(list(vocabulary.values())))


def cause_category(key: Column | str, vocabulary: dict[str, str] | None = None) -> Column:
    """Category of an already cleaned key; null when the key is not listed."""
    return F.try_element_at(_vocabulary_map(vocabulary or CAUSE_VOCABULARY), _col(key))


def normalise_cause(cause: Column | str, vocabulary: dict[str, str] | None = None) -> Column:
    """Standard category of a raw cause; null or unlisted gives 'Unknown'."""
    return F.coalesce(cause_category(clean_cause_key(cause), vocabulary), F.lit(UNKNOWN))


def is_listed(key: Column | str, vocabulary: dict[str, str] | None = None) -> Column:
    """True when a cleaned key is in the vocabulary; false for null."""
    return F.coalesce(cause_category(key, vocabulary).isNotNull(), F.lit(False))
