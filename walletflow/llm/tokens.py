"""Token ids of whole documents, and their cut into pieces that fit a sequence."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken

END_OF_TEXT = 2
#: What the vocabulary reads as one token, also inside a text.
_SPECIAL = {"<|endoftext|>": 50256}
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """Ranks of the byte-level vocabulary of 50,256 tokens in ``folder`` or $TOKENIZER_DIR.

    The same vocabulary also exists as byte_bpe_50k.json; both give the same
    ids, and the ranks are encoded about ten times faster.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(Path(path).stem, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_SPECIAL)


def document_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a whole text (null: none), then :data:`END_OF_TEXT`."""
    ids = encoding(path).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, END_OF_TEXT).astype("<u4")


def pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of a document's pieces; all but the first fill a sequence."""
    start = 0
    for end in range(len(ids) % capacity or capacity, len(ids) + 1, capacity):
        yield start, ids[start:end]
        start = end
