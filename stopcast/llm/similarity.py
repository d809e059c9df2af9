"""When two texts are near duplicates, and the steps of finding out that run inside a task."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stopcast.llm import set_sketch
from stopcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    is_run_start,
    distinct,
    factorize,
    mix64,
    concat_ranges,
)
from stopcast.llm.frames import DOC_ID
from stopcast.llm.words import NON_WHITESPACE, TokenizedTexts

TILE_KEYS = ["hood", "tile_row", "tile_column"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of word shingles have ``min_percent`` Jaccard similarity.

    Words are separated by ASCII white space, and A-Z is lowered. A text of fewer words than a
    shingle is one shingle. Shingles are compared by their 64-bit hashes.

    A band is ``band_registers`` registers. There are so many bands that a pair right at the
    threshold shares none of them with a chance of ``miss_rate``; for closer pairs it is far less.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_registers: int = 5
    miss_rate: float = 1e-8

    @property
    def n_bands(self) -> int:
        agreement = min(self.min_percent / 100, 0.99) ** self.band_registers
        return math.ceil(math.log(self.miss_rate) / math.log1p(-agreement))

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, hashes, bounds = TokenizedTexts.of(texts, NON_WHITESPACE).shingles(
            self.shingle_words
        )
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        new = is_run_start(hashes)
        new[bounds[bounds < len(hashes)]] = True
        return hashes[new], lengths_to_offsets(new)[bounds]

    def _registers(self, shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
        rows = set_sketch.compute_sketches(
            shingles, bounds, self.n_bands * self.band_registers
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Each text's set size, its registers, and a digest that equal sets share."""
        shingles, bounds = self._sets(texts)
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] for a, b in pairwise(bounds)
        ]
        return to_struct_array(
            n_shingles=np.diff(bounds),
            registers=self._registers(shingles, bounds),
            digest=pa.array(digests, pa.binary()),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Each text's registers and all its shingles, in hash order."""
        shingles, bounds = self._sets(texts)
        sets = [shingles[start:stop].tobytes() for start, stop in pairwise(bounds)]
        registers = self._registers(shingles, bounds)
        return to_struct_array(
            registers=registers, shingles=pa.array(sets, pa.binary())
        )

    def screen(self, tile: pa.Table) -> list:
        """The documents of a tile that may be linked, each with its possible later partners.

        Partners are on different sides and not yet connected, agree in a band, and have
        registers that leave the threshold likely enough.
        """
        ids = tile[DOC_ID].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        sides = tile["side"].to_numpy()
        labels = tile["label"].to_numpy()
        registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), "<u2")
        factors = mix64(np.arange(1, self.band_registers + 1, dtype=np.uint64))
        bands = registers.reshape(len(ids), -1, self.band_registers) @ factors
        registers = registers.reshape(len(ids), -1)

        apart = (sides[:, None] != sides) & (labels[:, None] != labels)
        one, other = np.nonzero(apart & (ids[:, None] < ids))
        banded = (bands[one] == bands[other]).any(axis=1)
        one, other = one[banded], other[banded]
        joint = set_sketch.JointLikelihood(
            registers[one], registers[other], sizes[one], sizes[other]
        )
        likely = joint.may_reach(self.min_percent / 100)
        one, other = one[likely], other[likely]

        involved = distinct(np.concatenate([one, other]))
        partners = to_list_array(
            ids[other], np.append(np.searchsorted(one, involved), len(one))
        )
        return [
            *tile.select([*TILE_KEYS, DOC_ID, "label"]).take(involved).columns,
            partners,
        ]

    def verify(self, tile: pa.Table) -> list:
        """Confirm a tile's partners on their full sets, and give enough links to connect them."""
        ids = tile[DOC_ID].to_numpy()
        labels = tile["label"].to_numpy().copy()
        shingles, bounds = _deserialize_sets(tile["shingles"])
        (universe, codes), sizes = factorize(shingles), np.diff(bounds)
        marked_by = np.full(len(universe), -1, np.int32)
        links = []
        for row, partners in enumerate(tile["partners"].to_pylist()):
            others = np.flatnonzero(np.isin(ids, partners) & (labels != labels[row]))
            if not len(others):
                continue
            marked_by[codes[bounds[row] : bounds[row + 1]]] = row
            shared = (
                marked_by[codes[concat_ranges(bounds[others], sizes[others])]] == row
            )
            overlap = np.add.reduceat(
                shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[others] - overlap
            for other in others[100 * overlap >= self.min_percent * union]:
                low, high = sorted([labels[row], labels[other]])
                if low != high:
                    labels[labels == high] = low
                    links.append((row, high))
        return [[labels[row] for row, _ in links], [absorbed for _, absorbed in links]]

    def telling_shingles(self, stored: pa.Array, common: pa.Array) -> pa.Array:
        """For each set, keys of which it shares at least one with every set that it is linked to.

        If shingles are ordered with the ``common`` ones last, linked sets overlap within their
        first shingles: as many as a set may lack in its partner, and one more. Those shingles are
        the keys, and the key 0 stands for all common ones.
        """
        shingles, bounds = _deserialize_sets(stored)
        keys = []
        for (start, stop), usual in zip(pairwise(bounds), common, strict=True):
            own = shingles[start:stop]
            needed = len(own) * (100 - self.min_percent) // 100 + 1
            rare = own[
                ~np.isin(own, np.frombuffer(usual.as_py() or b"", np.int64), True)
            ]
            keys.append(rare[:needed] if len(rare) >= needed else np.append(rare, 0))
        return pa.array(keys, pa.list_(pa.int64()))


def _deserialize_sets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    sets = column.to_pylist()
    return np.frombuffer(b"".join(sets), np.int64), lengths_to_offsets(
        [len(each) // 8 for each in sets]
    )


def common_shingles(block: pa.Table) -> list:
    """A block's neighbourhood, and the shingles that several of the block's documents have."""
    shingles, codes = factorize(_deserialize_sets(block["shingles"])[0])
    return [block["hood"][:1], [shingles[np.bincount(codes) > 1].tobytes()]]
