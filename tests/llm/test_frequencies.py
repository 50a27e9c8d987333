"""Test that each text gets the corpus-wide counts of its fingerprints, however the stored texts are partitioned."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.llm.arrays import Texts
from tillhouse.llm.frequencies import DistinctTexts
from tillhouse.llm.shingles import Shingles
from tillhouse.llm.workspace import Workspace

ROWS = [
    *((seed, random_text(seed, seed % 4, 30) + " " * seed) for seed in range(200)),
    *edge_case_rows(),
]

BATCH_CONFIGS = {
    "whole blocks": {},
    "blocks across batches": {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    "blocks across files": {"spark.sql.files.maxRecordsPerFile": "2"},
}


@pytest.fixture(params=BATCH_CONFIGS)
def layout(spark, request):
    for name, value in BATCH_CONFIGS[request.param].items():
        spark.conf.set(name, value)
    yield
    for name in BATCH_CONFIGS[request.param]:
        spark.conf.unset(name)


def sum_word_frequencies(spark):
    def sum_block_frequencies(block, lookup_counts):
        words = Shingles.of(Texts.of(block["text"]), 1)
        totals = np.bincount(
            words.owners, lookup_counts(words.hashes), len(block)
        ).astype(np.int64)
        return pa.table({"text": block["text"], "total": totals})

    with Workspace(spark) as workspace:
        texts = DistinctTexts.of(documents(spark, ROWS), workspace)
        return row_multiset(
            texts.with_frequencies(
                lambda batch: Shingles.of(batch, 1).hashes,
                sum_block_frequencies,
                "text string, total long",
            )
        )


def test_counts_frequencies_across_all_distinct_texts(spark, layout):
    words_by_text = {text or "": set((text or "").split()) for _, text in ROWS}
    counts = Counter(word for words in words_by_text.values() for word in words)
    assert sum_word_frequencies(spark) == row_multiset(
        (text, sum(counts[word] for word in words))
        for text, words in words_by_text.items()
    )


def test_counting_shuffles_fingerprints_but_not_text(spark, writes):
    sum_word_frequencies(spark)
    plan = writes[-1].executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(bucket") == 1
