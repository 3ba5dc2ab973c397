"""Registry and broker-access jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import registry as R
from keelson.session import join_path, work_dir
from keelson.sources import tables


def list_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered vessel with its name, whether or not it has data."""
    return R.list_vessels(tables.vessels(spark, tables_dir))


def validate_vessel_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested registry edits marked by whether their vessel id is well formed."""
    return R.validate_vessel_ids(tables.vessel_edits(spark, tables_dir))


def upsert_vessels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies the requested edits; writes the new registry snapshot and the rejected edits."""
    out_dir = out_dir or work_dir(spark, "registry")
    table, rejects = R.upsert_vessels(tables.vessels(spark, tables_dir), tables.vessel_edits(spark, tables_dir))
    snapshot = join_path(out_dir, "vessels")
    table.write.mode("errorifexists").parquet(snapshot)
    rejects.write.mode("errorifexists").parquet(join_path(out_dir, "vessel_edit_rejects"))
    return spark.read.schema(tables.SCHEMAS["vessels"]).parquet(snapshot)


def owner_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner emails claimed by more than one vessel across the registry and the requested edits."""
    return R.owner_email_conflicts(tables.vessels(spark, tables_dir), tables.vessel_edits(spark, tables_dir))


def owner_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner lookups for every email named in the requested edits."""
    return R.owner_vessels(tables.vessels(spark, tables_dir), tables.vessel_edits(spark, tables_dir))


def provision_vessel_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker accounts after giving every registered vessel a non-superuser account."""
    return R.provision_accounts(tables.vessels(spark, tables_dir), tables.broker_accounts(spark, tables_dir))


def provision_vessel_grants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts and grants for every vessel; writes both snapshots and returns the grants."""
    out_dir = out_dir or work_dir(spark, "broker")
    vessels = tables.vessels(spark, tables_dir)
    accounts = R.provision_accounts(vessels, tables.broker_accounts(spark, tables_dir))
    grants = R.provision_grants(vessels, tables.topic_grants(spark, tables_dir))
    accounts.write.mode("errorifexists").parquet(join_path(out_dir, "broker_accounts"))
    grants_path = join_path(out_dir, "topic_grants")
    grants.write.mode("errorifexists").parquet(grants_path)
    return spark.read.schema(tables.SCHEMAS["topic_grants"]).parquet(grants_path)


def grant_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required vessel topic grants that are missing or hold another mask."""
    return R.grant_drift(tables.vessels(spark, tables_dir), tables.topic_grants(spark, tables_dir))


def topic_access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each broker authorisation request was allowed by accounts and topic grants."""
    return R.topic_access_audit(
        tables.access_attempts(spark, tables_dir), tables.broker_accounts(spark, tables_dir),
        tables.topic_grants(spark, tables_dir),
    )


def unregistered_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels that send positions but are missing from the registry."""
    return R.unregistered_vessels(tables.positions(spark, tables_dir), tables.vessels(spark, tables_dir))


def vessel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered vessel: how many positions it has, on how many days, first and last fix."""
    return R.vessel_activity(tables.vessels(spark, tables_dir), tables.positions(spark, tables_dir))
