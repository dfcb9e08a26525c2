"""The category tree: flattening it and rolling spend up it.

The tree is an adjacency list (``parent_category_id``). It is walked with a
recursive common table expression, so the depth has no fixed cap; members of
a cycle and children of missing parents are never reached from a root and
drop out. The category table is a small dimension; the walk runs on it alone
and its output is joined to aggregated spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centsible.functions.dates import month_start
from centsible.functions.sqlref import POSTINGS_CTE
from centsible.operators.postings import is_debit

_WALK = """WITH RECURSIVE h(category_id, category_name, parent_category_id, category_type, full_path, level, ancestors,
  paths) MAX RECURSION LEVEL {levels} AS (
  SELECT category_id, category_name, parent_category_id, category_type, category_name, 0, array(category_id),
         array(category_name)
  FROM {cats} WHERE parent_category_id IS NULL
  UNION ALL
  SELECT k.category_id, k.category_name, k.parent_category_id, k.category_type,
         h.full_path || ' > ' || k.category_name, h.level + 1, array_append(h.ancestors, k.category_id),
         array_append(h.paths, h.full_path || ' > ' || k.category_name)
  FROM {cats} k JOIN h ON k.parent_category_id = h.category_id
)
SELECT category_id, category_name, parent_category_id, category_type, full_path, CAST(level AS INT) AS level,
       ancestors, paths
FROM h"""


def _walk(categories: DataFrame) -> DataFrame:
    # No tree is deeper than it has categories.
    cats = categories.select("category_id", "category_name", "parent_category_id", "category_type")
    return categories.sparkSession.sql(_WALK.format(levels=cats.count() + 1, cats="{cats}"), cats=cats)


def category_hierarchy(categories: DataFrame) -> DataFrame:
    """Every category reachable from a root, with its ' > '-joined path and depth."""
    return _walk(categories).drop("ancestors", "paths")


def category_closure(walked: DataFrame) -> DataFrame:
    """(category_id, ancestor_id, ancestor_path, ancestor_level) for every reached category and each
    of its ancestors, itself included; the walk's ancestor lists exploded."""
    return walked.select(
        "category_id",
        F.posexplode(F.arrays_zip(F.col("ancestors").alias("id"), F.col("paths").alias("path"))).alias("_lvl", "_a"),
    ).select(
        "category_id",
        F.col("_a.id").alias("ancestor_id"),
        F.col("_a.path").alias("ancestor_path"),
        F.col("_lvl").cast("int").alias("ancestor_level"),
    )


def category_rollup_spend(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly debit spend per household rolled up the tree.

    Spend is first reduced to (household, month, category); each total is then
    credited to the category and all its ancestors through the closure table
    (the walk's ancestor lists, exploded), bounded by the size of the tree.
    """
    closure = category_closure(_walk(categories))
    own = (
        postings.where(is_debit() & F.col("category_id").isNotNull())
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"), "category_id")
        .agg(F.sum("amount").alias("spend"))
    )
    rolled = (
        own.join(closure, "category_id")
        .groupBy(
            "household_id",
            "month",
            F.col("ancestor_id").alias("category_id"),
            F.col("ancestor_path").alias("full_path"),
            F.col("ancestor_level").alias("level"),
        )
        .agg(
            F.sum(F.when(F.col("ancestor_id") == F.col("category_id"), F.col("spend"))).alias("own_spend"),
            F.sum("spend").alias("total_spend"),
        )
    )
    return rolled.select(
        "household_id",
        "month",
        "category_id",
        "full_path",
        "level",
        F.coalesce(F.col("own_spend"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("own_spend"),
        F.col("total_spend").cast("decimal(22,2)").alias("total_spend"),
    )


_WALK_SQL = """WITH RECURSIVE h(category_id, category_name, parent_category_id, category_type, full_path, level) AS (
  SELECT category_id, category_name, parent_category_id, category_type, category_name, 0
  FROM categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT k.category_id, k.category_name, k.parent_category_id, k.category_type,
         h.full_path || ' > ' || k.category_name, h.level + 1
  FROM categories k JOIN h ON k.parent_category_id = h.category_id
)"""

# Reference SQL: the flattened category tree.
CATEGORY_HIERARCHY_SQL = f"""{_WALK_SQL}
SELECT category_id, category_name, parent_category_id, category_type, full_path, CAST(level AS INTEGER) AS level
FROM h
"""

# Reference SQL: monthly debit spend rolled up the category tree.
CATEGORY_ROLLUP_SPEND_SQL = f"""{_WALK_SQL},
a(ancestor_id, category_id) AS (
  SELECT category_id, category_id FROM h
  UNION ALL
  SELECT a.ancestor_id, k.category_id FROM h k JOIN a ON k.parent_category_id = a.category_id
),
{POSTINGS_CTE},
own AS (
  SELECT household_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, category_id,
         sum(amount) AS spend
  FROM p WHERE transaction_type = 'debit' AND category_id IN (SELECT category_id FROM h)
  GROUP BY ALL
)
SELECT o.household_id, o.month, a.ancestor_id AS category_id, h.full_path, CAST(h.level AS INTEGER) AS level,
       CAST(coalesce(sum(o.spend) FILTER (WHERE a.ancestor_id = o.category_id), 0) AS DECIMAL(22,2)) AS own_spend,
       CAST(sum(o.spend) AS DECIMAL(22,2)) AS total_spend
FROM own o JOIN a ON a.category_id = o.category_id JOIN h ON h.category_id = a.ancestor_id
GROUP BY o.household_id, o.month, a.ancestor_id, h.full_path, h.level
"""
