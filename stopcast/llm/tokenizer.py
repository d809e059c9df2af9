"""A pretrained byte-level BPE tokenizer, loaded once and shipped to the executors with the job."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stopcast.validation import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that the vocabulary expects, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """Encodes text as token ids and appends the EOS token ``end_id``. Null is treated as empty."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a tiktoken rank file, by default from the directory set in ``TOKENIZER_DIR``."""
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise InputError(
                    f"give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[Iterator[np.ndarray]]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        for texts in batches:
            yield (
                encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                for text in texts
            )

    def count(self, text: Column | str) -> Column:
        """Return each text's token count, including the EOS token."""

        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded_batch in self._encoded(batches):
                yield pa.array([len(ids) + 1 for ids in encoded_batch], pa.int64())

        return arrow_udf(count, "long")(text)

    def encode(self, text: Column | str) -> Column:
        """Return each text's token ids, followed by the EOS token."""
        end_id = self.end_id

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded_batch in self._encoded(batches):
                with_eos = [
                    np.append(ids, end_id).astype(np.int32) for ids in encoded_batch
                ]
                yield pa.array(with_eos, pa.list_(pa.int32()))

        return arrow_udf(encode, "array<int>")(text)
