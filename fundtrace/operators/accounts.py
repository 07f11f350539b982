"""The account listing: directory, owners, and agreement with the transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import name_key


def directory(accounts: DataFrame) -> DataFrame:
    """One row per (account_number, bank_id) with a comparable owner-name key.

    Repeated listings collapse to the greatest non-null value of each field;
    the name key is computed once per directory row, after the aggregation.
    """
    listed = accounts.groupBy("account_number", "bank_id").agg(
        F.max("bank_name").alias("bank_name"),
        F.max("entity_id").alias("entity_id"),
        F.max("entity_name").alias("entity_name"),
        F.count(F.lit(1)).alias("listings"),
    )
    return listed.select(
        "account_number", "bank_id", "bank_name", "entity_id", "entity_name",
        name_key(F.col("entity_name")).alias("name_key"), "listings",
    )


def owners(accounts: DataFrame) -> DataFrame:
    """Each account number's owner: its smallest listed entity id, any bank."""
    return (
        accounts.where(F.col("entity_id").isNotNull())
        .groupBy("account_number")
        .agg(F.min("entity_id").alias("entity_id"))
    )


def entity_activity(clean_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean transfers rolled up to account owners.

    Each transfer is joined to the owners of both its accounts, then emitted
    once per distinct owner involved, so an internal transfer counts once
    toward the owner's laundering count and in both directional counts.
    """
    owner_map = owners(accounts)
    from_owner = owner_map.select(F.col("account_number").alias("from_account"), F.col("entity_id").alias("from_owner"))
    to_owner = owner_map.select(F.col("account_number").alias("to_account"), F.col("entity_id").alias("to_owner"))
    owned = (
        clean_rows.select("txn_id", "from_account", "to_account", "is_laundering")
        .join(from_owner, "from_account", "left")
        .join(to_owner, "to_account", "left")
        .where(F.col("from_owner").isNotNull() | F.col("to_owner").isNotNull())
    )
    per_owner = owned.select(
        F.explode(F.array_distinct(F.array_compact(F.array("from_owner", "to_owner")))).alias("entity_id"),
        "from_owner",
        "to_owner",
        "is_laundering",
    )
    counts = per_owner.groupBy("entity_id").agg(
        F.count_if(F.col("from_owner") == F.col("entity_id")).alias("sent_count"),
        F.count_if(F.col("to_owner") == F.col("entity_id")).alias("received_count"),
        F.count_if((F.col("from_owner") == F.col("entity_id")) & (F.col("to_owner") == F.col("entity_id"))).alias("internal_count"),
        F.count_if(F.col("is_laundering") == 1).alias("laundering_count"),
    )
    used = (
        clean_rows.select(F.explode(F.array("from_account", "to_account")).alias("account_number"))
        .where(F.col("account_number").isNotNull())
        .distinct()
        .join(owner_map, "account_number")
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    return counts.join(used, "entity_id").select(
        "entity_id", "accounts", "sent_count", "received_count", "internal_count", "laundering_count"
    )


def unknown_accounts(clean_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts used in clean transfers but never listed, and listed but never used."""
    used = (
        clean_rows.select(F.explode(F.array_distinct(F.array("from_account", "to_account"))).alias("account_number"))
        .where(F.col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(F.count(F.lit(1)).alias("transfers"))
    )
    listed = accounts.select("account_number").distinct().withColumn("listed", F.lit(True))
    both = used.join(listed, "account_number", "full_outer")
    return both.where(F.col("transfers").isNull() | F.col("listed").isNull()).select(
        "account_number",
        F.when(F.col("listed").isNull(), F.lit("unlisted")).otherwise(F.lit("unused")).alias("side"),
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
    )
