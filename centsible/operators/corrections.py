"""Audit trail of the ledger: what each correction of a posting changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centsible import schemas
from centsible.sources.tables import read_ledger

# Stamps of the feed itself; all other columns of a posting are compared.
STAMPS = ("transaction_id", "created_at", "updated_at")
COMPARED = [f for f in schemas.TRANSACTIONS.fields if f.name not in STAMPS]


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text: dates as yyyy-MM-dd, amounts with their decimals, lists as JSON; NULL stays NULL."""
    return F.to_json(value) if isinstance(kind, T.ArrayType) else value.cast("string")


def posting_corrections(feed: DataFrame) -> DataFrame:
    """One row per corrected version and field that differs from the version before, with both values as text.

    Few postings are ever corrected. They are found by id and stamp alone; only their
    versions are then read with all columns. Exact re-deliveries are one version.
    """
    corrected = feed.groupBy("transaction_id").agg(F.min("updated_at").alias("_first"), F.max("updated_at").alias("_last")).where("_first < _last")
    versions = feed.join(corrected.select("transaction_id"), "transaction_id", "left_semi").dropDuplicates(["transaction_id", "updated_at"])
    own = F.struct("updated_at", *[f.name for f in COMPARED])
    before = F.lag(own).over(Window.partitionBy("transaction_id").orderBy("updated_at"))
    pairs = versions.withColumn("_before", before).where(F.col("_before").isNotNull())
    fields = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field"),
                as_text(F.col(f"_before.{f.name}"), f.dataType).alias("old_value"),
                as_text(F.col(f.name), f.dataType).alias("new_value"),
                (~F.col(f.name).eqNullSafe(F.col(f"_before.{f.name}"))).alias("changed"),
            )
            for f in COMPARED
        ]
    )
    changes = pairs.select(
        "transaction_id", "updated_at", "household_id", F.col("_before.updated_at").alias("previous_updated_at"), F.inline(F.filter(fields, lambda c: c["changed"]))
    )
    return changes.select("transaction_id", "updated_at", "field", "household_id", "previous_updated_at", "old_value", "new_value")


def posting_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    return posting_corrections(read_ledger(spark, folder).transactions)


def _field_sql(f: T.StructField) -> str:
    text = (lambda c: f"CAST(to_json({c}) AS VARCHAR)") if isinstance(f.dataType, T.ArrayType) else (lambda c: f"CAST({c} AS VARCHAR)")
    return f"""SELECT transaction_id, updated_at, '{f.name}' AS field, household_id, previous.updated_at AS previous_updated_at,
       {text('previous.' + f.name)} AS old_value, {text('v.' + f.name)} AS new_value
FROM v WHERE previous IS NOT NULL AND v.{f.name} IS DISTINCT FROM previous.{f.name}"""


# Reference SQL: versions compared field by field.
POSTING_CORRECTIONS_SQL = """WITH d AS (
  SELECT * FROM ledger_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id, updated_at) = 1
),
v AS (SELECT *, lag(d) OVER (PARTITION BY transaction_id ORDER BY updated_at) AS previous FROM d)
""" + "\nUNION ALL\n".join(map(_field_sql, COMPARED))
