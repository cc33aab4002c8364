"""Token ids of whole texts from a byte-level BPE rank file.

The encoder works on stretches of text that start with white space and end
before the next: the split pattern never joins text across such a boundary,
so encoding stretch by stretch gives exactly the ids of the whole text, and
each distinct stretch is encoded once per worker.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import sys
from array import array

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space, as the split pattern's \s has it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
# Distinct stretches remembered by one worker, some 100 MB.
MEMORY = 500_000
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """The default rank file in ``folder`` or, without one, TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


class TextEncoder(dict):
    """Stretch of text -> its token ids as little-endian 16-bit values."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end = len(ranks)  # the first free id marks the end of a text
        if self.end >= 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self.coding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, stretch: str) -> bytes:
        values = array("H", self.coding.encode_ordinary(stretch))
        if sys.byteorder == "big":
            values.byteswap()
        ids = values.tobytes()
        if len(self) < MEMORY and len(stretch) < 64:
            self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``, two bytes each, without an end mark."""
        return b"".join(map(self.__getitem__, _STRETCH.findall(text))) if text else b""


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)
