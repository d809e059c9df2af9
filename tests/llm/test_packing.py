"""Tests for sequence packing: parity with a reference best-fit packer and token round trips."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopcast.llm.packing import pack_best_fit, build_sequences, pack_documents
from stopcast.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, Tokenizer
from stopcast.validation import InputError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

COSTS = {16: 20.0, 32: 33.0, 64: 70.0}
BYTE_TOKENIZER = Tokenizer({bytes([value]): value for value in range(256)})


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_bin_loads_match_reference_best_fit(sizes):
    reference_bins = []
    for size in sorted(sizes, reverse=True):
        candidates = [bin_ for bin_ in reference_bins if bin_[0] >= size]
        best_bin = min(
            candidates, key=lambda bin_: bin_[0], default=[32 if size <= 32 else 64, 0]
        )
        reference_bins = [[best_bin[0] - size, best_bin[1] + size]] + [
            bin_ for bin_ in reference_bins if bin_ is not best_bin
        ]
    bins, _, loads, capacities = pack_best_fit(np.array(sizes, int), COSTS)
    assert sorted(loads) == sorted(load for _, load in reference_bins)
    assert np.bincount(bins, sizes).tolist() == loads.tolist()
    assert capacities.tolist() == [min(n for n in COSTS if n >= load) for load in loads]


def test_bins_open_at_lowest_cost_per_token_then_shrink_to_fit():
    bins, positions, _, capacities = pack_best_fit(np.array([20, 12, 40, 24, 9]), COSTS)
    assert (bins.tolist(), positions.tolist()) == ([1, 1, 0, 0, 2], [0, 20, 0, 40, 0])
    assert capacities.tolist() == [64, 32, 16]


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (4, "the same id"),
    ]
    rows += [(50, "repeated")] * 30 + [(n, prose(n, n % 15)) for n in range(100, 200)]
    input_df = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    plan = pack_documents(input_df, BYTE_TOKENIZER, COSTS, pool_documents=40)

    chunk_counts = Counter()
    for sequence in build_sequences(input_df, plan, BYTE_TOKENIZER).collect():
        assert len(sequence.token_ids) == sequence.capacity
        *chunks, padding = np.split(sequence.token_ids, np.cumsum(sequence.lengths))
        assert set(padding) <= {256}
        chunk_counts.update(zip(sequence.doc_ids, map(tuple, chunks), strict=True))
    encoded = [(doc_id, (*(text or "").encode(), 256)) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (doc_id, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert (
        plan.filter("doc_id = 50").selectExpr("sequence_id % 4").distinct().count() == 4
    )


def test_plan_has_high_utilization_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [prose(n, n % 11) for n in range(600)])
    plan = pack_documents(docs_df, BYTE_TOKENIZER, COSTS, pool_documents=250)
    assert_rows_equal(
        pack_documents(docs_df.repartition(5), BYTE_TOKENIZER, COSTS, 250),
        collect_rows(plan),
    )
    sequences = plan.dropDuplicates(["sequence_id"])
    assert (
        sequences.selectExpr("sum(sequence_tokens) / sum(capacity)").first()[0] > 0.93
    )


def test_tokenizer_loads_vocabulary_from_file(spark, tmp_path, monkeypatch):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\nYWI= 2\n")
    encoded = Tokenizer.load(tmp_path / "ranks").encode("text")
    assert documents(spark, ["abba"]).select(encoded).first()[0] == [2, 1, 0, 3]
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR, raising=False)
    with pytest.raises(InputError, match=TOKENIZER_DIR_ENV_VAR):
        Tokenizer.load()
