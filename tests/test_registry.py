"""Registry upserts, provisioning and the broker access audit against plain Python."""

import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions.ids import topic_filter_matches
from keelson.operators import registry as R
from keelson.plans import registry as PR
from keelson.sources import tables
from tests.compare import assert_same_rows

UUID = re.compile(r"urn:mrn:signalk:uuid:[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89abAB][0-9a-f]{3}-[0-9a-f]{12}")
MMSI = re.compile(r"urn:mrn:imo:mmsi:[2-7][0-9]{8}")


def sequential_upsert(vessels: pd.DataFrame, edits: pd.DataFrame):
    table = {r.vessel_id: (r.name, r.owner_email) for r in vessels.itertuples()}
    rejected = set()
    for e in edits.sort_values(["edited_at", "edit_id"]).itertuples():
        if not (UUID.fullmatch(e.vessel_id) or MMSI.fullmatch(e.vessel_id)):
            rejected.add(e.edit_id)
            continue
        email = None if pd.isna(e.owner_email) else e.owner_email
        if email is not None and any(v != e.vessel_id and em == email for v, (_, em) in table.items()):
            rejected.add(e.edit_id)
            continue
        table[e.vessel_id] = (None if pd.isna(e.name) else e.name, email)
    return table, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_upsert_matches_sequential_application(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    v = pd.read_parquet(os.path.join(d, "vessels.parquet"))
    e = pd.read_parquet(os.path.join(d, "vessel_edits.parquet"))
    table, rejected = sequential_upsert(v, e)
    got, rejects = R.upsert_vessels(tables.vessels(spark, d), tables.vessel_edits(spark, d))
    exp = pd.DataFrame([(k, n, m) for k, (n, m) in table.items()], columns=["vessel_id", "name", "owner_email"])
    assert_same_rows(got.toPandas(), exp)
    assert {r.edit_id for r in rejects.collect()} == rejected


def test_upsert_chain_of_email_moves(spark):
    # Made-up registry: an email freed by one edit is claimed by a later one.
    ids = ["urn:mrn:imo:mmsi:230000001", "urn:mrn:imo:mmsi:230000002", "urn:mrn:imo:mmsi:230000003"]
    v = spark.createDataFrame([(ids[0], "A", "a@x"), (ids[1], "B", "b@x")], "vessel_id string, name string, owner_email string")

    def t(minute):
        return datetime(2024, 1, 1, 0, minute, tzinfo=timezone.utc)

    e = spark.createDataFrame(
        [
            (1, ids[1], "B", "a@x", t(1)),   # rejected: A holds a@x
            (2, ids[0], "A", "c@x", t(2)),   # A moves to c@x
            (3, ids[1], "B", "a@x", t(3)),   # now allowed
            (4, ids[2], "C", "c@x", t(3)),   # rejected: A holds c@x
            (5, ids[0], "A", "b@x", t(4)),   # allowed: B left b@x at 3
            (6, " " + ids[2], "C", None, t(5)),  # invalid id
        ],
        "edit_id bigint, vessel_id string, name string, owner_email string, edited_at timestamp",
    )
    got, rejects = R.upsert_vessels(v, e)
    assert sorted(tuple(r) for r in got.collect()) == [(ids[0], "A", "b@x"), (ids[1], "B", "a@x")]
    assert sorted(r.edit_id for r in rejects.collect()) == [1, 4, 6]


@pytest.mark.parametrize(
    "flt,topic,ok",
    [
        ("a/b", "a/b", True), ("a/b", "a/c", False), ("a/+", "a/b", True), ("a/+", "a/b/c", False),
        ("a/#", "a", True), ("a/#", "a/b/c", True), ("#", "x/y", True), ("+/+", "a/", True),
        ("a/+/c", "a//c", True), ("a/#/c", "a/x/c", False), ("a/b", "a/+", False), ("a/+", "a/+", True),
        ("signalk/delta/v1", "signalk/delta/v1/stats", False),
    ],
)
def test_topic_filter_matching(spark, flt, topic, ok):
    got = spark.range(1).select(topic_filter_matches(F.lit(flt), F.lit(topic))).first()[0]
    assert got is ok


def _mqtt_match(flt: str, topic: str) -> bool:
    f, t = flt.split("/"), topic.split("/")
    if f and f[-1] == "#":
        f = f[:-1]
        if len(t) < len(f):
            return False
        t = t[: len(f)]
    return len(f) == len(t) and all(a == "+" or a == b for a, b in zip(f, t))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_access_audit(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    att = pd.read_parquet(os.path.join(d, "access_attempts.parquet"))
    acc = pd.read_parquet(os.path.join(d, "broker_accounts.parquet"))
    gr = pd.read_parquet(os.path.join(d, "topic_grants.parquet"))
    sup = dict(zip(acc.username, acc.is_superuser))
    by_user = gr.groupby("username")
    exp = []
    for a in att.itertuples():
        if a.username not in sup:
            allowed = False
        elif sup[a.username]:
            allowed = True
        else:
            g = by_user.get_group(a.username) if a.username in by_user.groups else gr.iloc[0:0]
            allowed = any((r.rw & a.access) > 0 and _mqtt_match(r.topic, a.topic) for r in g.itertuples())
        exp.append((a.attempt_id, allowed))
    got = PR.topic_access_audit(spark, d).toPandas()
    assert_same_rows(got, pd.DataFrame(exp, columns=["attempt_id", "allowed"]))


def test_superusers_get_wildcard_grants(spark):
    """Accounts and grants made up for the test."""
    accounts = spark.createDataFrame([("runner", True), ("boat", False)], "username string, is_superuser boolean")
    grants = spark.createDataFrame([("runner", "signalk/delta/+", 1), ("boat", "a", 5)], "username string, topic string, rw int")
    found = {tuple(r) for r in R.provision_superuser_grants(accounts, grants).collect()}
    wildcards = {("runner", f"signalk/delta/{t}", 7) for t in ("+", "+/stats", "+/latest/#")}
    assert found == wildcards | {("boat", "a", 5)}


def test_split_valid_vessels(spark, data_root):
    d = os.path.join(data_root, "odd")
    edits = tables.vessel_edits(spark, d)
    valid, rejects = R.split_valid_vessels(edits)
    assert valid.count() + rejects.count() == edits.count()
    flags = {r.edit_id: r.valid for r in R.validate_vessel_ids(edits).collect()}
    assert all(flags[r.edit_id] for r in valid.collect()) and not any(flags[r.edit_id] for r in rejects.collect())


def test_broadcast_only_within_measured_bounds(spark):
    from keelson.session import bounded_broadcast

    df = spark.range(100).selectExpr("id", "repeat('x', 100) AS pad")
    small = bounded_broadcast(df)
    big_rows = bounded_broadcast(df, max_rows=10)
    big_bytes = bounded_broadcast(df, max_bytes=1000)
    probe = spark.range(1000).withColumnRenamed("id", "k")

    def plan(d):
        return probe.join(d, probe.k == d.id)._jdf.queryExecution().optimizedPlan().toString()

    assert "BROADCAST" in plan(small).upper()
    assert "strategy=broadcast" not in plan(big_rows) and "strategy=broadcast" not in plan(big_bytes)


levels = st.sampled_from(["a", "b", "", "+", "#", "a+b"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.lists(levels, min_size=1, max_size=4), st.lists(levels, min_size=1, max_size=4)), min_size=1, max_size=30))
def test_topic_matching_on_generated_topics(spark, pairs):
    rows = [("/".join(f), "/".join(t)) for f, t in pairs]
    df = spark.createDataFrame(rows, "flt string, topic string")
    got = [r.m for r in df.select(topic_filter_matches("flt", "topic").alias("m")).collect()]
    assert got == [_mqtt_match(f, t) for f, t in rows]


# Made-up registry edits: few vessels and emails, many ties, to force chains of conflicts.
edit_rows = st.lists(
    st.tuples(
        st.sampled_from(["urn:mrn:imo:mmsi:230000001", "urn:mrn:imo:mmsi:230000002", "urn:mrn:imo:mmsi:230000003", "bad-id"]),
        st.sampled_from(["a@x", "b@x", "c@x", None]),
        st.integers(0, 5),
    ),
    min_size=1, max_size=20,
)


@settings(max_examples=8, deadline=None)
@given(edit_rows)
def test_upsert_fixed_point_on_generated_edits(spark, rows):
    vessels = pd.DataFrame(
        [("urn:mrn:imo:mmsi:230000001", "A", "a@x"), ("urn:mrn:imo:mmsi:230000002", "B", None)],
        columns=["vessel_id", "name", "owner_email"],
    )
    edits = pd.DataFrame(
        [(i, v, f"n{i}", e, pd.Timestamp("2024-01-01", tz="UTC") + pd.Timedelta(minutes=m)) for i, (v, e, m) in enumerate(rows)],
        columns=["edit_id", "vessel_id", "name", "owner_email", "edited_at"],
    )
    table, rejected = sequential_upsert(vessels, edits)
    v = spark.createDataFrame(vessels, "vessel_id string, name string, owner_email string")
    e = spark.createDataFrame(edits, "edit_id bigint, vessel_id string, name string, owner_email string, edited_at timestamp")
    got, rejects = R.upsert_vessels(v, e)
    exp = pd.DataFrame([(k, n, m) for k, (n, m) in table.items()], columns=["vessel_id", "name", "owner_email"])
    assert_same_rows(got.toPandas(), exp)
    assert {r.edit_id for r in rejects.collect()} == rejected
