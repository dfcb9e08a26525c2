"""Outliers and distributions of posting amounts per household and category.

Group statistics are mergeable aggregates (count, sum, sample deviation)
computed with partial aggregation, then joined back to the postings on
(household, category). A window over a category would hold the whole category
in one task; the join lets adaptive execution split a skewed key instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centsible.functions.sqlref import POSTINGS_CTE
from centsible.session import stage
from centsible.operators.postings import debits

_KEYS = ["household_id", "category_id"]


def sample_deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from a count and the decimal sums of amounts and of their squares.

    Only the last division is in floating point, so equal amounts deviate by exactly 0, whatever
    order they were added in; NULL for one row.
    """
    spread = (n.cast("decimal(20,0)") * squares.cast("decimal(38,4)") - total.cast("decimal(38,2)") * total.cast("decimal(38,2)")).cast("double")
    return F.sqrt(F.try_divide(spread, n.cast("double") * (n - 1).cast("double")))


def category_stats(rows: DataFrame) -> DataFrame:
    """Count, mean (double) and sample standard deviation of amount per (household, category_id)."""
    amount = F.col("amount")
    sums = rows.where(F.col("category_id").isNotNull()).groupBy(*_KEYS).agg(
        F.count(amount).alias("n"), F.sum(amount).alias("_sum"), F.sum(amount * amount).alias("_squares")
    )
    stats = sums.select(
        *_KEYS, "n", (F.col("_sum").cast("double") / F.col("n")).alias("category_avg"), sample_deviation(F.col("n"), F.col("_sum"), F.col("_squares")).alias("_sd")
    )
    return stats.where(F.col("_sd") > 0)


def _scored(rows: DataFrame) -> DataFrame:
    stats = category_stats(rows)
    return rows.join(stats, _KEYS).withColumn(
        "_z", (F.col("amount").cast("double") - F.col("category_avg")) / F.col("_sd")
    )


def spending_anomalies(postings: DataFrame, categories: DataFrame, threshold: float = 2.0, n: int = 50) -> DataFrame:
    """Per household, the n debits furthest from their category mean, beyond ``threshold`` deviations."""
    return top_anomalies(_scored(debits(postings)), categories, threshold, n)


def top_anomalies(scored: DataFrame, categories: DataFrame, threshold: float = 2.0, n: int = 50) -> DataFrame:
    """The anomaly list from debits carrying ``_z`` and ``category_avg``: per household the n largest |z| beyond ``threshold``."""
    scored = scored.where(F.abs(F.col("_z")) > threshold)
    scored = scored.join(categories.select("category_id", "category_name"), "category_id")
    w = Window.partitionBy("household_id").orderBy(F.abs(F.col("_z")).desc(), F.col("transaction_id").asc())
    return (
        scored.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select(
            "transaction_id",
            "household_id",
            "transaction_date",
            "category_name",
            "amount",
            "merchant",
            "category_avg",
            F.round(F.col("_z"), 2).cast("decimal(10,2)").alias("z_score"),
        )
    )


OUTLIER_COLUMNS = (
    "transaction_id",
    "household_id",
    "account_id",
    "category_id",
    "transaction_date",
    "amount",
    "description",
    "merchant",
    "transaction_type",
    "is_recurring",
    "created_at",
    "updated_at",
)


def zscore_outliers(postings: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Every posting, any type, more than ``threshold`` sample deviations from its category mean."""
    scored = _scored(postings).where(F.abs(F.col("_z")) > threshold)
    return scored.select(*OUTLIER_COLUMNS, F.col("_z").alias("z_score"))


DEFAULT_PS = (0.25, 0.5, 0.75, 0.9)


def exact_percentiles(values: DataFrame, keys: list[str], value: str, ps=DEFAULT_PS, partitions: int | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per ``keys`` group, linearly interpolated between closest ranks.

    With n sorted values v0..v(n-1) the p-th percentile sits at position
    p*(n-1), between v[floor] and v[floor + 1]. No group is ever held by one
    task, so a group with a third of all rows is as cheap as a small one:

    1. Values are reduced to (group, value, frequency) with partial aggregation.
    2. The distinct values are range-partitioned on (group, value). A large
       group spans many partitions; each (partition, group) piece is a chunk
       of consecutive values.
    3. A window over each chunk gives local running frequencies. Chunk
       totals are summed per group in chunk order, giving every chunk its
       starting rank and the group size n.
    4. Each distinct value knows the rank interval it covers, so it emits
       itself only for the target ranks that fall inside it; the final
       aggregate sees at most two rows per (group, p).

    Returns ``keys``, ``p`` (double), ``value_at`` (double) and ``n`` (long).
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_f"))
    ranged = counted.repartitionByRange(*keys, value) if partitions is None else counted.repartitionByRange(partitions, *keys, value)
    chunk_keys = ["_chunk", *keys]
    # Written once, so chunk totals and rows come from the same range boundaries whatever the session settings.
    chunked = stage(ranged.withColumn("_chunk", F.spark_partition_id()), "percentiles")
    local = Window.partitionBy(*chunk_keys).orderBy(value)
    rows = chunked.withColumn("_run", F.sum("_f").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunks = rows.groupBy(*chunk_keys).agg(F.sum("_f").alias("_cn"))
    in_group = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.select(
        *chunk_keys,
        (F.sum("_cn").over(in_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cn")).alias("_off"),
        F.sum("_cn").over(Window.partitionBy(*keys)).alias("n"),
    )
    ranked = rows.join(chunks, chunk_keys).select(
        *keys,
        F.col(value).cast("double").alias("_v"),
        (F.col("_off") + F.col("_run") - F.col("_f")).alias("_lo"),
        (F.col("_off") + F.col("_run")).alias("_hi"),
        "n",
    )
    targets = []
    for p in ps:
        pos = F.lit(float(p)) * (F.col("n") - 1)
        k = F.floor(pos)
        targets.append(
            F.struct(
                F.lit(float(p)).alias("p"),
                (pos - k).alias("frac"),
                ((F.col("_lo") <= k) & (k < F.col("_hi"))).alias("at_k"),
                ((F.col("_lo") <= k + 1) & (k + 1 < F.col("_hi"))).alias("at_next"),
            )
        )
    hits = F.filter(F.array(*targets), lambda t: t["at_k"] | t["at_next"])
    emitted = ranked.select(*keys, "_v", "n", F.explode(hits).alias("_t"))
    picked = emitted.groupBy(*keys, F.col("_t.p").alias("p")).agg(
        F.max(F.when(F.col("_t.at_k"), F.col("_v"))).alias("_vk"),
        F.max(F.when(F.col("_t.at_next"), F.col("_v"))).alias("_vk1"),
        F.max(F.col("_t.frac")).alias("_frac"),
        F.max("n").alias("n"),
    )
    interpolated = F.when(
        (F.col("_frac") == 0) | F.col("_vk1").isNull(), F.col("_vk")
    ).otherwise(F.col("_vk") + (F.col("_vk1") - F.col("_vk")) * F.col("_frac"))
    return picked.select(*keys, "p", interpolated.alias("value_at"), F.col("n").cast("long").alias("n"))


def amount_percentiles(postings: DataFrame, categories: DataFrame, ps=DEFAULT_PS, partitions: int | None = None) -> DataFrame:
    """Exact linearly interpolated debit-amount percentiles per household and category.

    Runs ``exact_percentiles`` over debits joined to their category, so a
    household or category holding most of the debits is split across tasks.
    """
    d = debits(postings).join(categories.select("category_id", "category_name"), "category_id")
    keys = ["household_id", "category_id", "category_name"]
    return exact_percentiles(d, keys, "amount", ps, partitions).select(
        *keys, "p", F.col("value_at").alias("amount_at"), F.col("n").alias("debit_count")
    )


# Reference SQL: anomalous debits per household.
SPENDING_ANOMALIES_SQL = f"""WITH {POSTINGS_CTE},
d AS (SELECT * FROM p WHERE transaction_type = 'debit' AND category_id IS NOT NULL),
s AS (
  SELECT household_id, category_id, avg(CAST(amount AS DOUBLE)) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd
  FROM d GROUP BY ALL
),
z AS (
  SELECT d.*, s.m, (CAST(d.amount AS DOUBLE) - s.m) / s.sd AS z
  FROM d JOIN s USING (household_id, category_id) WHERE s.sd > 0
)
SELECT z.transaction_id, z.household_id, z.transaction_date, c.category_name, z.amount, z.merchant,
       z.m AS category_avg, CAST(round(z.z, 2) AS DECIMAL(10,2)) AS z_score
FROM z JOIN categories c USING (category_id)
WHERE abs(z.z) > 2
QUALIFY row_number() OVER (PARTITION BY z.household_id ORDER BY abs(z.z) DESC, z.transaction_id) <= 50
"""

# Reference SQL: z-score outliers over every posting.
ZSCORE_OUTLIERS_SQL = f"""WITH {POSTINGS_CTE},
s AS (
  SELECT household_id, category_id, avg(CAST(amount AS DOUBLE)) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd
  FROM p WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT {", ".join("p." + c for c in OUTLIER_COLUMNS)}, (CAST(p.amount AS DOUBLE) - s.m) / s.sd AS z_score
FROM p JOIN s USING (household_id, category_id)
WHERE s.sd > 0 AND abs((CAST(p.amount AS DOUBLE) - s.m) / s.sd) > 2
"""

# Reference SQL: exact interpolated percentiles.
AMOUNT_PERCENTILES_SQL = f"""WITH {POSTINGS_CTE},
d AS (SELECT p.*, c.category_name FROM p JOIN categories c USING (category_id) WHERE transaction_type = 'debit'),
g AS (
  SELECT household_id, category_id, category_name, count(*) AS debit_count,
         quantile_cont(CAST(amount AS DOUBLE), [0.25, 0.5, 0.75, 0.9]) AS q
  FROM d GROUP BY ALL
)
SELECT household_id, category_id, category_name, unnest([0.25, 0.5, 0.75, 0.9]) AS p, unnest(q) AS amount_at,
       debit_count
FROM g
"""
