"""Merkle tree fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes the sections, a section its paragraphs, and a paragraph its sentences. Each line is
a paragraph. A section ends at an empty line or at a hash-based boundary, which occurs every eight
paragraphs on average. With this content-defined chunking, an edit changes only the hashes on its
path to the root. Trees store no text and can be compared without the source documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from stopcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    distinct,
    factorize,
    get_parent_indices,
    unpack,
)
from stopcast.llm.frames import TEXT, make_text_udf, expand_struct
from stopcast.llm.words import concat_utf8

_LEVELS = ("sections", "paragraphs", "sentences")
_TREE_SCHEMA = (
    "root string, sections array<struct<digest: long, paragraphs: array<struct<"
    "digest: long, sentences: array<struct<digest: long, n_chars: int>>>>>>"
)
_EDIT_FIELDS = ("start", "end", "other_start", "other_end")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 32


def _compute_digests(level_prefix: bytes, data: bytes, bounds: np.ndarray) -> bytes:
    """Hash each segment with SHA-256. The prefix provides domain separation between tree levels."""
    return b"".join(
        [
            sha256(level_prefix + data[start:stop]).digest()
            for start, stop in pairwise(bounds.tolist())
        ]
    )


def _truncate_digests(digests: bytes) -> np.ndarray:
    """Truncate each digest to its first 64 bits, as stored for non-root nodes."""
    return np.frombuffer(digests, "<i8")[:: _DIGEST_BYTES // 8].copy()


def _build_trees(texts: pa.Array) -> pa.Array:
    # Append a newline to every text so that a paragraph's hash is independent of its position.
    raw, text_bounds = concat_utf8(texts, "\n")
    data = np.frombuffer(raw, np.uint8)
    line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    sentence_bounds = distinct(
        np.append(line_bounds, terminators[data[terminators + 1] == ord(" ")] + 2)
    )
    n_continuation_bytes = np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), sentence_bounds
    )
    n_chars = np.diff(sentence_bounds - n_continuation_bytes).astype(np.int32)

    sentence_digests = _compute_digests(b"\0", raw, sentence_bounds)
    paragraph_bounds = np.searchsorted(sentence_bounds, line_bounds)
    paragraph_digests = _compute_digests(
        b"\1", sentence_digests, paragraph_bounds * _DIGEST_BYTES
    )
    is_section_end = (np.diff(line_bounds) == 1) | (
        _truncate_digests(paragraph_digests) % _PARAGRAPHS_PER_SECTION == 0
    )
    text_line_bounds = np.searchsorted(line_bounds, text_bounds)
    section_bounds = distinct(
        np.append(text_line_bounds, np.flatnonzero(is_section_end) + 1)
    )
    section_digests = _compute_digests(
        b"\2", paragraph_digests, section_bounds * _DIGEST_BYTES
    )
    root_bounds = np.searchsorted(section_bounds, text_line_bounds)
    root_digests = _compute_digests(b"\3", section_digests, root_bounds * _DIGEST_BYTES)

    nodes = to_struct_array(digest=_truncate_digests(sentence_digests), n_chars=n_chars)
    nodes = to_struct_array(
        digest=_truncate_digests(paragraph_digests),
        sentences=to_list_array(nodes, paragraph_bounds),
    )
    nodes = to_struct_array(
        digest=_truncate_digests(section_digests),
        paragraphs=to_list_array(nodes, section_bounds),
    )
    root_hex = pa.array(root_digests.hex(" ", _DIGEST_BYTES).split(), pa.string())
    return to_struct_array(root=root_hex, sections=to_list_array(nodes, root_bounds))


class _MerkleTreeBatch:
    """A column of Merkle trees flattened into per-level digests and parent-to-child offsets."""

    def __init__(self, nodes: pa.Array):
        self.digests, self.bounds = [], []
        for level in _LEVELS:
            nodes, bounds = unpack(nodes.flatten()[nodes.type.get_field_index(level)])
            self.digests.append(nodes.field("digest").to_numpy())
            self.bounds.append(bounds)
        self.n_chars = nodes.field("n_chars").to_numpy()
        self.bounds.append(lengths_to_offsets(self.n_chars))
        self.sentence_bounds = self.bounds[2][self.bounds[1][self.bounds[0]]]
        self.char_bounds = self.bounds[3][self.sentence_bounds]


def _either_null(trees: pa.Array, others: pa.Array) -> np.ndarray:
    return np.asarray(trees.is_null()) | np.asarray(others.is_null())


def _compute_similarity(trees: pa.Array, others: pa.Array) -> pa.Array:
    left = _MerkleTreeBatch(trees)
    right = _MerkleTreeBatch(others)
    rows = np.append(
        get_parent_indices(left.sentence_bounds),
        get_parent_indices(right.sentence_bounds),
    )
    digests = np.append(left.digests[-1], right.digests[-1])
    keys, codes = factorize(
        digests.view(np.uint64) + rows.view(np.uint64) * GOLDEN_GAMMA
    )
    key_to_row = np.empty(len(keys), np.int64)
    key_to_row[codes] = rows
    shared_chars = np.minimum(
        np.bincount(codes[: len(left.n_chars)], left.n_chars, len(keys)),
        np.bincount(codes[len(left.n_chars) :], right.n_chars, len(keys)),
    )
    total_chars = np.diff(left.char_bounds) + np.diff(right.char_bounds)
    similarity = (
        2 * np.bincount(key_to_row, shared_chars, len(trees)) / total_chars.clip(1)
    )
    return pa.array(similarity, mask=_either_null(trees, others))


def _find_diff_ranges(
    left: list[int], right: list[int]
) -> list[tuple[int, int, int, int]]:
    """Return the differing ranges as ``(left_start, left_stop, right_start, right_stop)``."""
    prefix_len, suffix_len, min_len = 0, 0, min(len(left), len(right))
    while prefix_len < min_len and left[prefix_len] == right[prefix_len]:
        prefix_len += 1
    while prefix_len + suffix_len < min_len and left[~suffix_len] == right[~suffix_len]:
        suffix_len += 1
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if set(left).isdisjoint(right):
        return (
            [(prefix_len, prefix_len + len(left), prefix_len, prefix_len + len(right))]
            if left or right
            else []
        )
    opcodes = SequenceMatcher(None, left, right).get_opcodes()
    return [
        tuple(prefix_len + offset for offset in offsets)
        for tag, *offsets in opcodes
        if tag != "equal"
    ]


def _diff_subtrees(
    left: _MerkleTreeBatch,
    right: _MerkleTreeBatch,
    level: int,
    left_lo: int,
    left_hi: int,
    right_lo: int,
    right_hi: int,
) -> Iterator:
    """Yield the differing code point ranges under the given node ranges of two trees."""
    left_bounds = left.bounds[level]
    right_bounds = right.bounds[level]
    left_lo = left_bounds[left_lo]
    left_hi = left_bounds[left_hi]
    right_lo = right_bounds[right_lo]
    right_hi = right_bounds[right_hi]
    if level == len(_LEVELS):
        yield left_lo, left_hi, right_lo, right_hi
        return
    diff_ranges = _find_diff_ranges(
        left.digests[level][left_lo:left_hi].tolist(),
        right.digests[level][right_lo:right_hi].tolist(),
    )
    for left_start, left_stop, right_start, right_stop in diff_ranges:
        offsets = (
            left_lo + left_start,
            left_lo + left_stop,
            right_lo + right_start,
            right_lo + right_stop,
        )
        yield from _diff_subtrees(left, right, level + 1, *offsets)


def _compute_edits(trees: pa.Array, others: pa.Array) -> pa.Array:
    left = _MerkleTreeBatch(trees)
    right = _MerkleTreeBatch(others)
    null_mask = _either_null(trees, others)
    edits_by_row = [
        (
            []
            if null_mask[row]
            else list(_diff_subtrees(left, right, 0, row, row + 1, row, row + 1))
        )
        for row in range(len(trees))
    ]
    bounds = lengths_to_offsets(list(map(len, edits_by_row)))
    offsets = (
        np.array([edit for edits in edits_by_row for edit in edits], np.int64)
        .reshape(-1, 4)
        .T
    )
    rows = get_parent_indices(bounds)
    # The appended newline is not part of the text, so lines added after it start one offset earlier.
    at_end = offsets[1] == left.char_bounds[rows + 1]
    offsets[0::2] -= at_end & (offsets[0::2] == offsets[1::2]).any(axis=0)
    offsets[1::2] -= at_end
    offsets -= np.repeat([left.char_bounds[rows], right.char_bounds[rows]], 2, axis=0)
    edit_structs = to_struct_array(**dict(zip(_EDIT_FIELDS, offsets, strict=True)))
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), edit_structs, mask=pa.array(null_mask)
    )


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree, whose ``root`` is 64 hex digits. Null is treated as empty."""
    return make_text_udf(_build_trees, _TREE_SCHEMA)(text)


def tree_similarity(tree: Column | str, other: Column | str) -> Column:
    """Return the fraction of both texts' code points that belong to shared sentences.

    The result is 1 for identical texts, including two empty ones, and null if either tree is null.
    """
    return arrow_udf(_compute_similarity, "double")(tree, other)


def diff_trees(tree: Column | str, other: Column | str) -> Column:
    """Return the sentence-level edits between two texts, skipping identical subtrees.

    Each edit replaces code points ``start:end`` of the first text with ``other_start:other_end``
    of the second. Applying all edits yields the second text. Returns null if either tree is null.
    """
    fields = ", ".join(f"{name}: long" for name in _EDIT_FIELDS)
    return arrow_udf(_compute_edits, f"array<struct<{fields}>>")(tree, other)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``, without a shuffle."""
    tree = build_merkle_tree(TEXT)
    return expand_struct(
        documents, struct(tree["root"].alias("fingerprint"), tree.alias("tree"))
    )
