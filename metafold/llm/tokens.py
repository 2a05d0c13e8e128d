"""Token ids of whole texts from a public word-level BPE tokenizer file.

Such a tokenizer never looks across white space, so each distinct word is tokenized once per
Python worker and the ids of a text are put together from the words' ids.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from metafold.llm.text_hashing import find_words, hash_words, text_blocks

WORD_TOKENIZER = "word_bpe_49k.json"

#: Bytes of text looked up at once, and distinct words that a worker remembers.
_BLOCK, _MOST_WORDS = 1 << 21, 1_500_000


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, read where the job starts and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)) as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes bytes as letters: visible ones as they are, the rest from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + n for n, b in enumerate(hidden)}


class WordIds:
    """Looks up the ids of words, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.words: dict[int, bytes] = {}
        self.cores: dict[str, bytes] = {}

    def _core(self, part: str) -> bytes:
        ids = self.cores.get(part)
        if ids is None:
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
            self.cores[part] = ids
        return ids

    def ids_of(self, word: str) -> bytes:
        """Letters with closing punctuation are split here; all else goes the full way."""
        core = word.rstrip(".,;:!?")
        if core.isalpha() and "Σ" not in core and "İ" not in core and unicodedata.is_normalized("NFC", core):
            ids = self._core(core.lower())
            return ids + self._core(word[len(core):]) if len(core) < len(word) else ids
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, column: pa.Array):
        """Yield (first row, ids of a block's texts, offsets of its rows in them)."""
        for first, _, data, offsets in text_blocks(column, _BLOCK, lower=False):
            starts, ends, rows = find_words(data, offsets)
            hashes, at, which = np.unique(hash_words(data, starts, ends), return_index=True,
                                          return_inverse=True)
            if len(self.words) + len(self.cores) > _MOST_WORDS:
                self.words.clear()
                self.cores.clear()
            found = list(map(self.words.get, hashes.tolist()))
            raw = data.tobytes()
            for k in [k for k, ids in enumerate(found) if ids is None]:
                word = raw[starts[at[k]]:ends[at[k]]].decode()
                found[k] = self.words[int(hashes[k])] = self.ids_of(word)
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            known, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths) - lengths
            counts = lengths[which]
            total = np.concatenate([[0], np.cumsum(counts)])
            ids = known[np.repeat(begins[which] - total[:-1], counts) + np.arange(total[-1])]
            yield first, ids, total[rows]
