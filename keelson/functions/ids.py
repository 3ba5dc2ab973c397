"""Vessel identifiers and broker topic filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.timecols import col

# A vessel id is a version-4 UUID URN (lower-case hex, variant digit 8, 9, a, b,
# A or B) or an MMSI URN (nine digits, the first 2 to 7). Whole-string match.
VESSEL_UUID_PATTERN = r"\Aurn:mrn:signalk:uuid:[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89abAB][0-9a-f]{3}-[0-9a-f]{12}\z"
VESSEL_MMSI_PATTERN = r"\Aurn:mrn:imo:mmsi:[2-7][0-9]{8}\z"


def is_valid_vessel_id(vessel_id: str | Column) -> Column:
    c = col(vessel_id)
    return F.coalesce(c.rlike(VESSEL_UUID_PATTERN) | c.rlike(VESSEL_MMSI_PATTERN), F.lit(False))


def topic_filter_matches(topic_filter: str | Column, topic: str | Column) -> Column:
    """Broker topic-filter matching, level by level on ``/``.

    A filter level ``+`` matches any one level; a final ``#`` matches all
    remaining levels (zero or more); other levels must be equal. Wildcards in
    ``topic`` itself are plain text.
    """
    f = F.split(col(topic_filter), "/", -1)
    t = F.split(col(topic), "/", -1)
    nf, nt = F.size(f), F.size(t)
    has_hash = F.element_at(f, -1) == F.lit("#")
    prefix_len = F.when(has_hash, nf - 1).otherwise(nf)
    prefix = F.slice(f, 1, prefix_len)
    t_prefix = F.slice(t, 1, prefix_len)
    levels_ok = F.forall(F.zip_with(prefix, t_prefix, lambda a, b: (a == F.lit("+")) | (a == b)), lambda x: x)
    size_ok = F.when(has_hash, nt >= prefix_len).otherwise(nt == nf)
    return size_ok & F.coalesce(levels_ok, F.lit(False))
