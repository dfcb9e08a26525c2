"""Corpus queries against their reference SQL."""

import pytest

from centsible.llm import exact_dedup, topk
from compare import assert_same, duck

QUERIES = {
    "exact duplicates": (exact_dedup.exact_duplicate_documents, exact_dedup.EXACT_DUPLICATES_SQL),
    "nearest embeddings": (topk.nearest_embeddings, topk.NEAREST_EMBEDDINGS_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_reference_sql(spark, data_dir, name, size):
    query, sql = QUERIES[name]
    assert assert_same(query(spark, f"{data_dir}/{size}"), duck(f"{data_dir}/{size}"), sql) > 0
