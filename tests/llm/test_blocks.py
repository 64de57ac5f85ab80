"""Tests of per-key sums across corpus blocks against a reference count. Texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from linkloom.llm import blocks, parcels
from tests.llm.samples import create_docs_df, generate_text
from tests.support import collect_by_key


@pytest.mark.parametrize(("fan", "hops"), [(100, 1), (5, 2), (3, 3)])
def test_blocks_receive_global_totals_with_one_leader_per_key(
    spark, monkeypatch, fan, hops
):
    def count_words(block):
        return np.unique(block.texts.words().hashes(), return_counts=True)

    def get_word_totals(block):
        words = block.texts.words()
        totals = block.totals(aggregation_id)
        distinct_words = words.spelled().take(
            np.unique(words.hashes(), return_index=True)[1]
        )
        columns = (
            distinct_words.to_arrow().to_pylist(),
            totals["total"].tolist(),
            totals["leads"].tolist(),
        )
        return [[column] for column in columns]

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(parcels, "MAX_FAN", fan)
    texts = [
        " ",
        *(f"everywhere {generate_text(seed, 10 * seed)}" for seed in range(20)),
    ]
    corpus = blocks.Corpus(
        create_docs_df(spark, list(enumerate(texts))), "text", lit(0)
    )
    aggregation_id = corpus.tally(count_words)
    schema = "words array<string>, totals array<long>, leads array<boolean>"
    result = corpus.rewrite(get_word_totals, schema)
    actual = result.selectExpr("inline(arrays_zip(words, totals, leads))").collect()
    expected = Counter(" ".join(texts).split())
    assert len(corpus.hops) == hops
    assert {(word, total) for word, total, _ in actual} == expected.items()
    assert sorted(word for word, _, is_leader in actual if is_leader) == sorted(
        expected
    )


def test_partitioned_corpus_distributes_blocks_evenly_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    docs = create_docs_df(spark, [(doc_id, "word") for doc_id in range(24)]).coalesce(1)
    corpus = blocks.PartitionedCorpus(docs, "text", lit(0))
    corpus.tally(
        lambda block: np.unique(block.texts.words().hashes(), return_counts=True)
    )
    totals = corpus.rewrite(
        lambda block: [block.totals(0)["total"].tolist()], "total long"
    )
    rows_per_partition = collect_by_key(
        totals.where("total = 24").groupBy(spark_partition_id()).count()
    )
    assert rows_per_partition == dict.fromkeys(range(4), 6)
