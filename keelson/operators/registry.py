"""Vessel registry, broker accounts and topic grants.

These are dimension tables: small next to the telemetry, growing with the
fleet. They are broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.ids import is_valid_vessel_id, topic_filter_matches
from keelson.functions.timecols import utc_day_number
from keelson.session import bounded_broadcast, checkpoint_root

DELTA_TOPIC_PREFIX = "signalk/delta/"
# Grant masks: 1 read, 2 write, 4 subscribe. A vessel may read, write and
# subscribe its own topic, and read and subscribe its statistics topic.
VESSEL_TOPIC_RW = 7
VESSEL_STATS_RW = 5
SUPERUSER_RW = 7
SUPERUSER_TOPICS = ("+", "+/stats", "+/latest/#")  # below the delta topics
REJECT_INVALID_ID = "invalid vessel id"
REJECT_EMAIL_TAKEN = "owner email held by another vessel"


def list_vessels(vessels: DataFrame) -> DataFrame:
    return vessels.select("vessel_id", "name")


def validate_vessel_ids(edits: DataFrame) -> DataFrame:
    return edits.select("edit_id", "vessel_id", is_valid_vessel_id("vessel_id").alias("valid"))


def split_valid_vessels(df: DataFrame, column: str = "vessel_id") -> tuple[DataFrame, DataFrame]:
    """Splits a table by whether ``column`` holds a well-formed vessel id: ``(valid, rejects)``.

    Rejects carry a ``reason``.
    """
    flag = is_valid_vessel_id(column)
    return df.filter(flag), df.filter(~flag).withColumn("reason", F.lit(REJECT_INVALID_ID))


def owner_email_conflicts(vessels: DataFrame, edits: DataFrame) -> DataFrame:
    """Emails paired with two or more distinct vessel ids across registry and edits.

    One aggregation: the set of ids per email is built map-side before the
    shuffle, so repeated pairs cost nothing.
    """
    pairs = vessels.select("owner_email", "vessel_id").unionByName(edits.select("owner_email", "vessel_id"))
    g = pairs.filter(F.col("owner_email").isNotNull()).groupBy("owner_email").agg(
        F.sort_array(F.collect_set("vessel_id")).alias("vessel_ids")
    )
    g = g.select("owner_email", F.size("vessel_ids").cast("long").alias("n_vessels"), "vessel_ids")
    return g.filter(F.col("n_vessels") >= 2)


def owner_vessels(vessels: DataFrame, lookups: DataFrame) -> DataFrame:
    """The vessel owned by each looked-up email; no owner gives nulls."""
    emails = lookups.select("owner_email").filter(F.col("owner_email").isNotNull()).distinct()
    owned = vessels.filter(F.col("owner_email").isNotNull()).select("owner_email", "vessel_id", "name")
    return emails.join(owned, "owner_email", "left")


def _before(a0, a1, b0, b1):
    return (a0 < b0) | ((a0 == b0) & (a1 < b1))


def _decide(current: DataFrame, edits: DataFrame) -> DataFrame:
    """One round: re-decides every edit from the acceptance flags of the previous round."""
    lo = F.lit(-(1 << 63)).cast("long")
    initial = current.select("vessel_id", "owner_email", lo.alias("k0"), lo.alias("k1"))
    accepted = edits.filter("accepted").select("vessel_id", "owner_email", "k0", "k1")
    events = initial.unionByName(accepted)
    w = Window.partitionBy("vessel_id").orderBy("k0", "k1")
    held = events.select(
        F.col("vessel_id").alias("holder"), "owner_email", "k0", "k1",
        F.lead("k0").over(w).alias("n0"), F.lead("k1").over(w).alias("n1"),
    ).filter(F.col("owner_email").isNotNull())
    e = edits.alias("e")
    h = held.alias("h")
    cond = (
        (F.col("e.owner_email") == F.col("h.owner_email"))
        & (F.col("e.vessel_id") != F.col("h.holder"))
        & _before(F.col("h.k0"), F.col("h.k1"), F.col("e.k0"), F.col("e.k1"))
        & (F.col("h.n0").isNull() | _before(F.col("e.k0"), F.col("e.k1"), F.col("h.n0"), F.col("h.n1")))
    )
    conflicts = e.join(h, cond, "left_semi").select("edit_id")
    return edits.drop("accepted").join(conflicts.withColumn("conflict", F.lit(True)), "edit_id", "left").select(
        *[c for c in edits.columns if c != "accepted"], F.col("conflict").isNull().alias("accepted")
    )


def upsert_vessels(current: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applies registry edits in (edited_at, edit_id) order, keeping owner emails unique.

    An edit inserts its vessel or overwrites name and owner_email (nulls
    included). It is rejected when its id is invalid, or when its non-null
    email is held by another vessel at that moment.

    Sequential semantics are computed as a fixed point with joins instead of a
    loop over edits: start with every edit accepted, then repeatedly re-decide
    each edit against the email holdings implied by the current flags. The
    decision of the k-th edit depends only on earlier edits, so after k rounds
    the first k are final; the loop stops as soon as no flag changes, which
    usually takes a few rounds. Each round is checkpointed to cut lineage.

    Returns ``(table, rejects)``.
    """
    checkpoint_root(current.sparkSession)
    flagged = edits.withColumn("_valid", is_valid_vessel_id("vessel_id"))
    invalid = flagged.filter(~F.col("_valid")).select("edit_id", "vessel_id", F.lit(REJECT_INVALID_ID).alias("reason"))
    state = flagged.filter("_valid").select(
        "edit_id", "vessel_id", "name", "owner_email",
        F.unix_micros("edited_at").alias("k0"), F.col("edit_id").alias("k1"), F.lit(True).alias("accepted"),
    ).checkpoint()
    current = current.select("vessel_id", "name", "owner_email")
    while True:
        nxt = _decide(current, state).checkpoint()
        changed = nxt.alias("n").join(state.alias("s"), "edit_id").filter(F.col("n.accepted") != F.col("s.accepted")).limit(1).count()
        state = nxt
        if changed == 0:
            break
    lo = F.lit(-(1 << 63)).cast("long")
    events = current.select("vessel_id", "name", "owner_email", lo.alias("k0"), lo.alias("k1")).unionByName(
        state.filter("accepted").select("vessel_id", "name", "owner_email", "k0", "k1")
    )
    table = events.groupBy("vessel_id").agg(F.max_by(F.struct("name", "owner_email"), F.struct("k0", "k1")).alias("_r"))
    table = table.select("vessel_id", "_r.name", "_r.owner_email")
    rejects = invalid.unionByName(
        state.filter(~F.col("accepted")).select("edit_id", "vessel_id", F.lit(REJECT_EMAIL_TAKEN).alias("reason"))
    )
    return table, rejects


def required_accounts(vessels: DataFrame) -> DataFrame:
    return vessels.select(F.col("vessel_id").alias("username"), F.lit(False).alias("is_superuser"))


def required_grants(vessels: DataFrame) -> DataFrame:
    v = F.col("vessel_id")
    own = vessels.select(v.alias("username"), F.concat(F.lit(DELTA_TOPIC_PREFIX), v).alias("topic"), F.lit(VESSEL_TOPIC_RW).alias("rw"))
    stats = vessels.select(
        v.alias("username"), F.concat(F.lit(DELTA_TOPIC_PREFIX), v, F.lit("/stats")).alias("topic"), F.lit(VESSEL_STATS_RW).alias("rw")
    )
    return own.unionByName(stats)


def provision_accounts(vessels: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every registered vessel gets a non-superuser account; upsert by username."""
    req = required_accounts(vessels)
    return accounts.join(req.select("username"), "username", "left_anti").unionByName(req)


def provision_grants(vessels: DataFrame, grants: DataFrame) -> DataFrame:
    """Every registered vessel gets its two topic grants; upsert by (username, topic)."""
    req = required_grants(vessels)
    return grants.join(req.select("username", "topic"), ["username", "topic"], "left_anti").unionByName(req)


def provision_superuser_grants(accounts: DataFrame, grants: DataFrame) -> DataFrame:
    """Every superuser gets wildcard grants on all vessels' topics; upsert by (username, topic)."""
    topics = F.array(*(F.lit(DELTA_TOPIC_PREFIX + t) for t in SUPERUSER_TOPICS))
    req = accounts.filter("is_superuser").select("username", F.explode(topics).alias("topic"), F.lit(SUPERUSER_RW).alias("rw"))
    return grants.join(req.select("username", "topic"), ["username", "topic"], "left_anti").unionByName(req)


def grant_drift(vessels: DataFrame, grants: DataFrame) -> DataFrame:
    """Required grants that are missing or hold another mask."""
    req = required_grants(vessels).withColumnRenamed("rw", "required_rw")
    cur = grants.select("username", "topic", F.col("rw").alias("current_rw"))
    j = req.join(cur, ["username", "topic"], "left")
    return j.filter(F.col("current_rw").isNull() | (F.col("current_rw") != F.col("required_rw"))).select(
        "username", "topic", "current_rw", "required_rw"
    )


def topic_access_audit(attempts: DataFrame, accounts: DataFrame, grants: DataFrame) -> DataFrame:
    """Whether each broker authorisation request was allowed.

    Allowed for superusers, or when a grant of the user has ``rw & access > 0``
    and its topic filter matches the requested topic. Each user's grants are
    gathered into one array row, and that small per-user table is broadcast
    (after a size check), so the attempts are never shuffled.
    """
    per_user = grants.groupBy("username").agg(F.collect_list(F.struct("topic", "rw")).alias("_grants"))
    per_user = per_user.join(accounts.select("username", "is_superuser"), "username", "full")
    a = attempts.join(bounded_broadcast(per_user), "username", "left")
    granted = F.exists(
        F.coalesce(F.col("_grants"), F.array().cast("array<struct<topic:string,rw:int>>")),
        lambda g: ((g["rw"].bitwiseAND(F.col("access"))) > 0) & topic_filter_matches(g["topic"], F.col("topic")),
    )
    allowed = F.coalesce(F.col("is_superuser"), F.lit(False)) | (F.col("is_superuser").isNotNull() & granted)
    return a.select("attempt_id", allowed.alias("allowed"))


def unregistered_vessels(points: DataFrame, vessels: DataFrame) -> DataFrame:
    """Vessels that send positions but have no registry row (exact id match)."""
    per = points.groupBy("context").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    reg = bounded_broadcast(vessels.select(F.col("vessel_id").alias("context")))
    return per.join(reg, "context", "left_anti")


def vessel_activity(vessels: DataFrame, points: DataFrame) -> DataFrame:
    """Per registered vessel: position count, active UTC days, first and last fix."""
    daily = points.groupBy("context", utc_day_number("ts").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_f"), F.max("ts").alias("_l")
    )
    per = daily.groupBy("context").agg(
        F.sum("_n").alias("n_points"), F.count(F.lit(1)).alias("active_days"),
        F.min("_f").alias("first_ts"), F.max("_l").alias("last_ts"),
    )
    j = vessels.select("vessel_id", "name").join(per.withColumnRenamed("context", "vessel_id"), "vessel_id", "left")
    return j.select(
        "vessel_id", "name",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        "first_ts", "last_ts",
    )
