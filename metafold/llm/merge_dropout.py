"""Subword encoding with seeded merge dropout, and its exact decoding.

A byte-pair tokenizer joins the best-scored neighbours of a text again and again. Here each join that
comes up on the agenda is skipped with a small probability, so that a model sees a word in varied
pieces. A keyed hash of the document and the place in its text decides, anew for each occurrence of a
word. Words of equal length are joined side by side, one join of each at a time. The same seed gives
the same pieces on any cluster, and whatever was skipped, the pieces always spell the text.
"""

from __future__ import annotations

import heapq
import os
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows
from metafold.llm.text_hashing import mix

PIECE_TOKENIZER = "piece_bpe_32k.model"

#: Letters encoded at once.
_BLOCK = 1 << 20
_MASK = (1 << 64) - 1
_LONG_SEGMENT = 48

# An entry of the agenda is the rank of a pair, then the place of its left symbol in six bits.
_PLACE_BITS, _LATER, _NEVER = 6, 1 << 29, 1 << 30
_PAIR = 1 << 21

#: Blanks become U+2581. Where a text has that letter itself, this half of a pair, which no text
#: can hold, stands for it, and it is spelled in bytes.
_OWN_MARK = "\udfff"
_CLOSING = ".,;:!?"


def tokenizer_model(folder: str | None = None) -> bytes:
    """The tokenizer's model, read where the job starts and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as f:
        return f.read()


class PieceTable:
    """Pieces of a byte-pair model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        pieces = sp.id_to_piece(list(range(n)))
        special = [sp.is_control(k) or sp.is_unknown(k) for k in range(n)]
        self.bytes = np.zeros(256, np.int32)
        self.spelling = [b"" if special[k] else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        for k in filter(sp.is_byte, range(n)):
            value = int(pieces[k][3:5], 16)
            self.bytes[value], self.spelling[k] = k, bytes([value])
        # Only merged pieces have a rank; lower ones are joined first.
        plain = [k for k in range(n) if not special[k] and not sp.is_byte(k)]
        self.ids = {pieces[k]: k for k in plain}
        merged = sorted((k for k in plain if len(pieces[k]) > 1), key=lambda k: -sp.get_score(k))
        self.ranks = {pieces[k]: rank for rank, k in enumerate(merged)}
        self.merged = np.array(merged, np.int32)
        # A symbol is a piece's id, or the size of the vocabulary plus a letter that is no piece.
        self.size = n
        self.letters = np.arange(n, n + 0x110000, dtype=np.int32)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = k
        pairs = [(a, b, rank) for piece, rank in self.ranks.items() for cut in range(1, len(piece))
                 if (a := self.symbol(piece[:cut])) is not None and (b := self.symbol(piece[cut:])) is not None]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left * _PAIR + right)
        self.pair_ranks = np.append(rank << _PLACE_BITS, _NEVER).astype(np.int32)  # the last one is for other pairs
        # Where no piece joins a letter to closing punctuation, the word is joined first.
        self.apart = not any(a.isalpha() and b in _CLOSING for p in self.ids for a, b in zip(p, p[1:]))

    def symbol(self, text: str) -> int | None:
        return self.ids.get(text, self.size + ord(text) if len(text) == 1 else None)

    def agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols, shifted to make room for a place."""
        return self.pair_ranks[self.pairs.get_indexer(left.astype(np.int64) * _PAIR + right)]

    def ids_of(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, and how many each has: letters that are no piece are spelled in bytes."""
        counts = np.ones(len(symbols), np.int64)
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, counts
        letters = symbols[odd] - self.size
        counts[odd] += (letters > 0x7F).astype(np.int64) + (letters > 0x7FF) + (letters > 0xFFFF)
        text = letters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").replace(_OWN_MARK, "▁")
        ids = np.repeat(symbols, counts)
        ids[ids >= self.size] = self.bytes[np.frombuffer(text.encode(), np.uint8)]
        return ids, counts

    def join_long(self, segment: str, dropout: float, key: int) -> list[int]:
        """Symbols of a long segment, with a heap as agenda; its joins are drawn one by one."""
        symbols: list[str | None] = list(segment)
        n, limit, agenda = len(symbols), int(dropout * (1 << 31)), []
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def propose(left, right):
            joined = symbols[left] + symbols[right]
            if joined in self.ranks:
                heapq.heappush(agenda, (self.ranks[joined], left, right, joined))

        for k in range(n - 1):
            propose(k, k + 1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or after[left] != right \
                    or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            if limit:
                key = (key * 6364136223846793005 + 1442695040888963407) & _MASK
                if key >> 33 < limit:
                    continue
            symbols[left], symbols[right] = joined, None
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return [self.symbol(s) for s in symbols if s is not None]


class _Encoder:
    """Encodes many texts at once."""

    def __init__(self, model: bytes, dropout: float):
        self.table, self.dropout = PieceTable(model), dropout
        with np.errstate(divide="ignore"):
            self.log_kept = np.log1p(-dropout)

    def _joins_before_skip(self, keys: np.ndarray) -> np.ndarray:
        """How many joins are made before the next skipped one."""
        if not self.dropout:
            return np.full(len(keys), _MASK >> 1, np.int64)
        return (np.log(((keys >> np.uint64(11)) + 0.5) / (1 << 53)) / self.log_kept).astype(np.int64)

    def _join(self, letters: np.ndarray, later: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Join the symbols of segments of one length, a column each; -1 stands where one was joined to its left.

        Best pairs come first, leftmost first, those marked ``later`` last. A skipped pair comes up
        again only if a neighbour changes.
        """
        size, width = letters.shape
        edge = np.full((1, width), -1, np.int32)
        symbols = np.concatenate([edge, letters, edge]).ravel()
        place = np.repeat(np.arange(size + 2, dtype=np.int32), width)
        place[width:-width] += np.where(later, _LATER, 0).astype(np.int32).ravel()
        after, before = np.arange(len(symbols)) + width, np.arange(len(symbols)) - width
        agenda = np.full(len(symbols), _NEVER, np.int32)

        def propose(left, right):
            ranks = self.table.agenda(symbols[left], symbols[right])
            agenda[left] = np.where(ranks < _NEVER, ranks + place[left], _NEVER)

        inner = np.arange(width, size * width)
        propose(inner, inner + width)
        joins = self._joins_before_skip(keys)
        while True:
            best = agenda.reshape(-1, width).min(axis=0)
            column = np.flatnonzero(best < _NEVER)
            if not len(column):
                return symbols[width:-width].reshape(size, width)
            best = best[column] & (_LATER - 1)
            left = (best & ((1 << _PLACE_BITS) - 1)) * width + column
            made = joins[column] > 0
            joins[column] -= 1
            if not made.all():
                skipped = column[~made]
                agenda[left[~made]] = _NEVER
                keys[skipped] = keys[skipped] * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
                joins[skipped] = self._joins_before_skip(keys[skipped])
                left, best = left[made], best[made]
            right = after[left]
            symbols[left], symbols[right], agenda[right] = self.table.merged[best >> _PLACE_BITS], -1, _NEVER
            after[left] = after[right]
            before[after[left]] = left
            propose(left, after[left])
            propose(before[left], left)

    def _closing(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Marks the punctuation that closes a word."""
        marks = np.isin(letters, list(map(ord, _CLOSING)))
        if not self.table.apart or not marks.any():
            return np.zeros(len(letters), bool)
        # The last letter that is no such mark, in the segment of each letter.
        last = np.maximum.accumulate(np.where(marks, -1, np.arange(len(letters))))[ends - 1]
        word = last >= starts
        found, which = np.unique(letters[last], return_inverse=True)
        word &= np.array([chr(c).isalpha() for c in found])[which]
        return np.arange(len(letters)) > np.repeat(np.where(word, last, len(letters)), ends - starts)

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts and how many each has; a text's key and the place of each segment decide on its joins."""
        found = [split_segments(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        segments = list(chain.from_iterable(found))
        places = np.arange(1, len(segments) + 1) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = mix(mix(places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) + np.repeat(keys, counts))
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        letters = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols, filled = self.table.letters[letters], np.flatnonzero(sizes)
        later = self._closing(letters, starts[filled], ends[filled])
        for size in np.flatnonzero(np.bincount(np.minimum(sizes, _LONG_SEGMENT + 1))):
            if 1 < size <= _LONG_SEGMENT:
                chosen = np.flatnonzero(sizes == size)
                at = starts[chosen] + np.arange(size)[:, None]
                symbols[at] = self._join(symbols[at], later[at], keys[chosen])
        for k in np.flatnonzero(sizes > _LONG_SEGMENT):
            joined = self.table.join_long(segments[k], self.dropout, int(keys[k]))
            symbols[starts[k]:ends[k]] = -1
            symbols[starts[k]:starts[k] + len(joined)] = joined
        kept = np.flatnonzero(symbols >= 0)
        ids, lengths = self.table.ids_of(symbols[kept])
        total = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = np.concatenate([[0], ends])[np.cumsum(counts)]
        return ids, np.diff(total[np.searchsorted(kept, text_ends)], prepend=0)


# A segment is a run of blanks with what follows it; line breaks stand alone.
_ODD_BLANKS = re.compile(r"▁▁|▁\n|▁\Z|\n\Z")


def split_segments(text: str) -> list[str]:
    """Cut a text where no piece of the model can reach across."""
    text = "▁" + text.replace("▁", _OWN_MARK).replace(" ", "▁")
    if _ODD_BLANKS.search(text):
        return re.findall(r"▁+[^▁\n]*|[^▁\n]+|\n", text)
    return text.replace("\n", " \n ").replace("▁", " ▁").split(" ")[1:]


def _blocks(texts: list[str | None]):
    """Ends of blocks of whole texts."""
    letters = 0
    for k, text in enumerate(texts, 1):
        letters += len(text or "")
        if letters >= _BLOCK or k == len(texts):
            yield k
            letters = 0


def _encode(model: bytes, dropout: float):
    def run(batches):
        encoder = _Encoder(model, dropout)
        for batch in batches:
            texts, first, found = batch.column("text").to_pylist(), 0, []
            keys = batch.column("key").to_numpy().view(np.uint64)
            for end in _blocks(texts):
                found.append(encoder.encode(texts[first:end], keys[first:end]))
                first = end
            sizes = np.concatenate([[0], *[n for _, n in found]])
            values = np.concatenate([np.zeros(0, np.int32), *[ids for ids, _ in found]])
            offsets = pa.array(np.cumsum(sizes).astype(np.int32), mask=np.array([t is None for t in texts] + [False]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(values))],
                                             names=["doc_id", "ids"])

    return run


def encode_texts(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 11) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ids, skipping each merge with probability ``dropout``.

    Returns doc_id and ids. What is skipped follows from the seed, the doc_id and the place in the text; without
    dropout the ids are those of the plain tokenizer. A null text has null ids, an empty one has
    none. Repeated rows are encoded alike. Other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
            .mapInArrow(_encode(model, dropout), "doc_id bigint, ids array<int>"))


def _decode(model: bytes):
    spelling = PieceTable(model).spelling
    letters, sizes = np.frombuffer(b"".join(spelling), np.uint8), np.array(list(map(len, spelling)))
    begins = np.cumsum(sizes) - sizes

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            texts = []
            for k in range(len(ids)):
                own = ids[k].values
                if own is None:
                    texts.append(None)
                    continue
                own = own.to_numpy()
                lengths = sizes[own]
                ends = np.cumsum(lengths)
                at = np.repeat(begins[own] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
                texts.append(letters[at].tobytes()[1:].decode())  # the first blank was put there
            columns = [batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    return run


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add the ``text`` that ``ids`` spell; ``encoded`` has doc_id and ids. Null ids give null."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(model), "doc_id bigint, ids array<int>, text string")


def dropout_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with merge dropout and report what the ids decode to.

    text_crc32 is the checksum of the decoded text, which equals that of the document.
    """
    model = tokenizer_model()
    decoded = decode_ids(encode_texts(read_rows(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_ids"),
                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
