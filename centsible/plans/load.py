"""The ledger load: validate the seven tables, quarantine bad rows, write clean tables.

For each table, rows are read under the declared schema (omitted columns get
their defaults, explicit NULLs stay), the posting feed is reduced to its
latest versions, and every kept row is labelled with the rules it breaks:
the column rules of the ledger schema and references to parent rows missing
from the tables as read. Labelled rows are written once to staging; the
clean and quarantine tables and the counts are all taken from there, so no
table is validated twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible import schemas
from centsible.operators import accounts as acc
from centsible.operators import hierarchy as hier
from centsible.operators import quality as qa
from centsible.operators.postings import latest_postings
from centsible.session import job_folder
from centsible.sources.tables import apply_defaults, read_table, table_path
from centsible.streaming import state

COUNTS_SCHEMA = "table_name string, rows_in bigint, rows_superseded bigint, rows_rejected bigint, rows_loaded bigint"


def _reference_checks(table: str, raw: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    out = []
    for child, fk, parent, pk in qa.FOREIGN_KEYS:
        if child == table:
            keys = raw[parent].select(F.col(pk).alias(f"_{fk}_key")).where(F.col(f"_{fk}_key").isNotNull()).distinct()
            out.append((fk, f"{fk}_fk", keys))
    return out


def label_rows(df: DataFrame, table: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Add ``_reasons``: sorted names of the column and reference rules a row breaks."""
    labelled = df.withColumn("_rules", qa.broken_rules(table))
    fk_flags = []
    for fk, name, keys in _reference_checks(table, raw):
        flag = f"_miss_{fk}"
        keys = keys.withColumn(flag, F.lit(False))
        labelled = labelled.join(keys, F.col(fk) == F.col(f"_{fk}_key"), "left").drop(f"_{fk}_key")
        labelled = labelled.withColumn(flag, F.col(fk).isNotNull() & F.col(flag).isNull())
        fk_flags.append((flag, name))
    extra = [F.when(F.col(flag), F.lit(name)) for flag, name in fk_flags]
    reasons = F.array_sort(F.array_compact(F.concat(F.col("_rules"), F.array(*extra)))) if extra else F.col("_rules")
    return labelled.withColumn("_reasons", reasons).drop("_rules", *[f for f, _ in fk_flags])


def ledger_load(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the seven ledger tables from ``source`` into clean tables under ``target``.

    Writes ``target/<table>`` (transactions partitioned by booking month and id block),
    ``target/_quarantine/<table>`` (rejected rows with their reasons),
    ``target/_summary`` (postings loaded, first and last booking date), and
    registers the ``category_hierarchy`` and ``account_activity`` views over
    the clean tables. Returns one row of counts per table.
    """
    raw = {}
    for t in schemas.LEDGER_TABLES:
        given = set(spark.read.parquet(table_path(source, t)).columns)
        table = read_table(spark, source, t)
        raw[t] = apply_defaults(table.select(*[c for c in table.columns if c in given]), t)
    counts = []
    for t in schemas.LEDGER_TABLES:
        rows = raw[t]
        kept = latest_postings(rows) if t == "ledger_transactions" else rows
        staging = f"{target}/_staging/{t}"
        label_rows(kept, t, raw).write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)
        clean = staged.where(F.size("_reasons") == 0).drop("_reasons")
        if t == "ledger_transactions":
            state.write_state(state.with_layout(clean), f"{target}/{t}", mode="overwrite")
        else:
            clean.write.mode("overwrite").parquet(f"{target}/{t}")
        staged.where(F.size("_reasons") > 0).write.mode("overwrite").parquet(f"{target}/_quarantine/{t}")
        n_in = rows.count()
        split = staged.agg(
            F.count(F.when(F.size("_reasons") > 0, 1)).alias("rej"), F.count(F.when(F.size("_reasons") == 0, 1)).alias("ok")
        ).first()
        kept_n = split["rej"] + split["ok"]
        counts.append((t, n_in, n_in - kept_n, split["rej"], split["ok"]))
    register_views(spark, target)
    loaded_summary(spark, target).write.mode("overwrite").parquet(f"{target}/_summary")
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def read_clean(spark: SparkSession, target: str, table: str) -> DataFrame:
    """One of the clean tables; the transactions with all that was merged into them since."""
    if table == "ledger_transactions":
        return state.read_current(spark, f"{target}/{table}")
    df = spark.read.parquet(f"{target}/{table}")
    cols = [f.name for f in schemas.TABLES[table].fields]
    return df.select(*cols)


def register_views(spark: SparkSession, target: str) -> None:
    """Define the category_hierarchy and account_activity views over the clean tables."""
    cats = read_clean(spark, target, "categories")
    hier.category_hierarchy(cats).createOrReplaceTempView("category_hierarchy")
    acc.account_activity(read_clean(spark, target, "accounts"), read_clean(spark, target, "ledger_transactions")).createOrReplaceTempView(
        "account_activity"
    )


def loaded_summary(spark: SparkSession, target: str) -> DataFrame:
    """Row count and first and last booking date of the loaded transactions."""
    t = read_clean(spark, target, "ledger_transactions")
    return t.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def ledger_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_load(spark, folder, job_folder(spark, "ledger_load"))


# Reference SQL: counts of the ledger load.
def _load_sql() -> str:
    from centsible.operators.quality import FOREIGN_KEYS, _sql_rules

    parts = []
    for t in schemas.LEDGER_TABLES:
        kept = (
            "(SELECT * FROM ledger_transactions QUALIFY row_number() OVER "
            "(PARTITION BY transaction_id ORDER BY updated_at DESC) = 1)"
            if t == "ledger_transactions"
            else t
        )
        fks = [
            f"({fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
            for c, fk, p, pk in FOREIGN_KEYS
            if c == t
        ]
        bad = f"len({_sql_rules(t)}) > 0" + "".join(f" OR {x}" for x in fks)
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
            f"(SELECT count(*) FROM {t}) - count(*) AS rows_superseded, "
            f"count(*) FILTER (WHERE {bad}) AS rows_rejected, count(*) FILTER (WHERE NOT ({bad})) AS rows_loaded "
            f"FROM {kept} k"
        )
    return "\nUNION ALL\n".join(parts)


LEDGER_LOAD_SQL = _load_sql()
