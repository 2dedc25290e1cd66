"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE vocabularies of this family cut a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's search runs out of stack in white space of about a million characters.
_LONG_SPACE = 1 << 18


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the default vocabulary in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_definition(path: str) -> str:
    """The vocabulary file's text, to be sent to executors that can't read ``path`` themselves."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """The vocabulary file writes bytes as printable characters: most stand for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def has_long_space(text: str) -> bool:
    """True for every text with a run of white space of ``2 * _LONG_SPACE`` characters; may be true from half of that.

    Such a run covers at least one of the blocks looked at, and most blocks are left at their first character.
    """
    return len(text) >= _LONG_SPACE and any(text[i:i + _LONG_SPACE].isspace() for i in range(0, len(text), _LONG_SPACE))


class Encoder:
    """Encodes texts to the same ids as the ``tokenizers`` library does with the same file.

    tiktoken does the merging, several times faster. It merges by rank, which is
    the order of ids here. Texts with very long white space, which it can't
    cut, go to the ``tokenizers`` library itself.
    """

    def __init__(self, definition: str):
        self._definition, self._slow = definition, None
        known = json.loads(definition)
        to_byte = _byte_of_character()
        self.special = {t["content"]: t["id"] for t in known["added_tokens"] if t["special"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in known["model"]["vocab"].items() if token not in self.special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=self.special)
        self.size = self._encoding.n_vocab

    def _by_tokenizers(self, text: str, special: bool) -> list[int]:
        if self._slow is None:
            self._slow = Tokenizer.from_str(self._definition)
        self._slow.encode_special_tokens = not special
        return self._slow.encode(text, add_special_tokens=False).ids

    def plain(self, text: str) -> list[int]:
        """Ids of a text in which names of special tokens are ordinary text."""
        return self._by_tokenizers(text, False) if has_long_space(text) else self._encoding.encode_ordinary(text)

    def encode(self, text: str) -> list[int]:
        return self.ids(text).tolist()

    def ids(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers."""
        if has_long_space(text):
            return np.array(self._by_tokenizers(text, True), "<u4")
        special = "all" if any(s in text for s in self.special) else set()
        return self._encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=()).astype("<u4", copy=False)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(definition)
