"""Test benchmark overlap detection against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from stopcast.llm.decontamination import (
    WindowIndex,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from stopcast.llm.words import TokenizedTexts
from tests.llm.corpus import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal

LONG, OTHER = prose(1, 30), prose(2, 13)
BENCHMARK_ITEMS = [
    (9, LONG),
    (9, LONG),
    (10, LONG.upper()),
    (11, OTHER),
    (12, "Çödé, İstanbul"),
    (13, "one"),
]
BENCHMARK_ITEMS += [(14, "same same"), (15, None), (16, "?!"), (None, "nameless item")]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id long, text string")


def reference_overlap(text):
    words = words_of(text, ALPHANUMERIC)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words_of(item_text, ALPHANUMERIC)
        size = min(len(item_words), 13)
        windows = (
            [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
            if item_words
            else []
        )
        for i in range(len(words)):
            if words[i : i + size] in windows:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 200])
def test_overlap_matches_brute_force_with_single_or_sharded_index(
    spark, max_index_bytes
):
    texts = (
        [f"{prose(5, n)} {OTHER}" for n in (247, 248)]
        + EDGE_CASE_TEXTS
        + ["a nameless item"]
    )
    texts += [
        prose(1, 12),
        " ".join(LONG.split()[12:]),
        f"{LONG}; {OTHER.replace(' ', '-')} one",
    ]
    texts += [f"{prose(6, 20_000)} {prose(1, 14)}", "x Çödé İstanbul"]
    input_df = with_conflicting_columns(documents(spark, texts))
    duplicated_df = input_df.union(input_df)
    result_df = find_contamination(
        duplicated_df, benchmark(spark), max_index_bytes=max_index_bytes
    )
    expected = [
        (doc_id, *reference_overlap(text), "mine") for doc_id, text in enumerate(texts)
    ]
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "key"
    assert_rows_equal(result_df.select(*columns), expected * 2)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: np.zeros(len(self), np.uint64)
    )
    index = WindowIndex(pa.table({"item_id": ["1", "2"], "text": ["a b c", "x y"]}), 3)
    null_spans = pa.nulls(
        2, pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
    )
    results = index.scan(pa.array(["q a b c q", "a b q y x"]), null_spans).to_pylist()
    assert [(row["n_hit"], row["item_ids"]) for row in results] == [(3, ["1"]), (0, [])]


def test_removes_contaminated_spans_or_documents(spark):
    input_df = documents(
        spark, [f"é😀 [{OTHER}] ü, one!", "clean", None, f"{prose(3, 30)} one"]
    )
    expected = [(0, "é😀 [] ü, !"), (1, "clean"), (2, None), (3, prose(3, 30) + " ")]
    assert_rows_equal(cut_contaminated_spans(input_df, benchmark(spark)), expected)
    assert set(collect_by_id(drop_contaminated(input_df, benchmark(spark)))) == {
        1,
        2,
        3,
    }


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
        ).count()
        == 10
    )
