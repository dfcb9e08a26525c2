"""Category suggestions for uncategorised postings, learned from categorised ones.

The model is a back-off frequency classifier built from aggregates: for each
evidence key, the category most often seen with it among labelled postings
and its share as confidence. Keys are tried from the most specific to the
most general:

1. household and merchant;
2. merchant across households;
3. description text with digits removed (bank text carries reference numbers);
4. transaction type;
5. the most common category overall.

Merchant and description keys are folded: case, surrounding and repeated
blanks and accent encodings do not change them. Every step is a hash
aggregate or an equi-join on aggregated keys; the transaction id is never
used as evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.functions.text import fold_text
from centsible.sources.tables import read_ledger

def description_key(c: Column) -> Column:
    """Folded description without digits (reference numbers vary per posting)."""
    return F.trim(F.regexp_replace(fold_text(F.regexp_replace(c, r"[0-9]+", " ")), r"\s+", " "))


def _features(postings: DataFrame) -> DataFrame:
    return postings.select(
        "transaction_id",
        "household_id",
        "category_id",
        fold_text(F.col("merchant")).alias("_merchant"),
        description_key(F.col("description")).alias("_desc"),
        F.coalesce(F.col("transaction_type"), F.lit("")).alias("_type"),
    )


LEVELS = (
    ("household_merchant", ["household_id", "_merchant"]),
    ("merchant", ["_merchant"]),
    ("description", ["_desc"]),
    ("type", ["_type"]),
)


def _best(labelled: DataFrame, keys: list[str]) -> DataFrame:
    usable = F.lit(True)
    for k in keys:
        if k != "household_id":
            usable = usable & F.col(k).isNotNull() & (F.col(k) != "")
    counts = labelled.where(usable).groupBy(*keys, "category_id").agg(F.count(F.lit(1)).alias("_n"))
    # Most frequent category per key; ties go to the smaller category id.
    return counts.groupBy(*keys).agg(
        F.max_by("category_id", F.struct("_n", (-F.col("category_id")).alias("_tie"))).alias("_pred"),
        (F.max("_n") / F.sum("_n")).alias("_conf"),
    )


def fit_autotag(labelled: DataFrame) -> dict[str, DataFrame]:
    """Per-level lookup tables (keys -> predicted category and confidence) from labelled postings."""
    feats = _features(labelled)
    tables = {name: _best(feats, keys) for name, keys in LEVELS}
    tables["global"] = _best(feats.withColumn("_all", F.lit("all")), ["_all"])
    return tables


def predict_autotag(model: dict[str, DataFrame], postings: DataFrame) -> DataFrame:
    """Predicted category and confidence for every posting given, by the first level that knows it."""
    out = _features(postings)
    preds, confs = [], []
    for name, keys in LEVELS:
        t = model[name].select(*keys, F.col("_pred").alias(f"_p_{name}"), F.col("_conf").alias(f"_c_{name}"))
        out = out.join(t, keys, "left")
        preds.append(F.col(f"_p_{name}"))
        confs.append(F.col(f"_c_{name}"))
    g = model["global"].select(F.col("_pred").alias("_p_global"), F.col("_conf").alias("_c_global"))
    out = out.withColumn("_all", F.lit("all")).join(F.broadcast(g.withColumn("_all", F.lit("all"))), "_all", "left")
    preds.append(F.col("_p_global"))
    confs.append(F.col("_c_global"))
    return out.select(
        "transaction_id",
        "household_id",
        F.coalesce(*preds).cast("long").alias("predicted_category_id"),
        F.coalesce(*confs).cast("double").alias("confidence"),
    )


def labelled_postings(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Postings whose category_id names a category: the training labels."""
    return postings.join(categories.select("category_id"), "category_id", "left_semi")


def category_autotag(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """A proposed category for every posting with a NULL category_id."""
    model = fit_autotag(labelled_postings(postings, categories))
    return predict_autotag(model, postings.where(F.col("category_id").isNull()))


def category_autotag_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return category_autotag(L.postings, L.categories)
