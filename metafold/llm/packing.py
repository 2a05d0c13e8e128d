"""Packing of tokenized documents into training windows with a controlled mixture of sources.

Each source is a queue of tokens. A deficit round-robin fills window after window: a source
earns its target share of every window, is served when it has earned a piece worth cutting,
and carries what it has not used into the next windows. The shares are whole numbers of tokens
over a cycle of windows, at whose end all deficits are zero, so the schedule of one cycle
holds for all of them. Sources too small for a piece in every cycle form a stream of their own,
which is inserted into that of the others piece by piece, at even distances.
Where a token lands then follows from its position in its queue, and every partition cuts its own
documents without seeing the others.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, small_side, stored
from metafold.llm.tokens import WordIds, tokenizer_json

#: Windows in a cycle, and the least tokens that a source is served at a time.
CYCLE_WINDOWS, LEAST_PIECE = 64, 256

#: Sources with a queue of their own, besides those with a target; smaller ones share as many queues by hash.
MOST_QUEUES = 256


@dataclass
class Marks:
    """Evenly spaced positions: ``count`` of them, the first ``longer`` steps longer by one."""
    first: int
    count: int
    step: int
    longer: int

    def at(self, k):
        return self.first + k * self.step + np.minimum(k, self.longer)

    def passed(self, place):
        """How many marks are at or before a position."""
        x, turn = place - self.first, self.longer * (self.step + 1)
        k = np.where(x < turn, x // (self.step + 1), self.longer + (x - turn) // self.step)
        return np.clip(k + 1, 0, self.count)


@dataclass
class Insertion:
    """Pieces of a small stream, which begin at ``pieces``, inserted at the ``gaps`` of a large one."""
    pieces: Marks
    gaps: Marks
    small: bool                       # whether positions in the small stream are mapped
    base: int                         # where the two begin in the joint stream

    def place(self, starts: np.ndarray, places: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Map runs of tokens into the joint stream, and cut those that an insertion divides."""
        marks = self.pieces if self.small else self.gaps
        before = marks.passed(places)
        inside = marks.passed(places + np.diff(starts, append=end) - 1) - before
        run = np.repeat(np.arange(len(starts)), inside + 1)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(inside + 1) - inside - 1, inside + 1)
        passed = before[run] + nth
        at = np.where(nth > 0, marks.at(passed - 1), places[run])
        starts = starts[run] + at - places[run]
        return starts, self.base + at + (self.gaps.at(passed - 1) if self.small else self.pieces.at(passed))


@dataclass
class Phase:
    """Cycles during which the same sources are served."""
    base: int                         # position in the phase's stream
    cycles: int
    length: int                       # tokens of a cycle
    starts: dict[str, int]            # by queue: its first token of this phase
    quotas: dict[str, int]            # by queue: its tokens in a cycle
    slots: dict[str, tuple[np.ndarray, np.ndarray]]  # by queue: slot starts in quota and cycle
    insertions: tuple[Insertion, ...] = ()  # from the phase's stream to the joint one
    origin: int = 0                   # position of the joint stream in the packed one


def serve_cycle(quotas: dict[str, int], window: int) -> list[tuple[str, int]]:
    """The order in which one cycle serves the queues, as (queue, tokens)."""
    left, total = dict(quotas), sum(quotas.values())
    deficit = dict.fromkeys(quotas, 0.0)
    served: list[tuple[str, int]] = []
    for at in range(0, total, window):
        room = min(window, total - at)
        for q in quotas:
            deficit[q] += quotas[q] * room / total
        while room:
            q = max((q for q in left if left[q]), key=lambda q: (deficit[q], q))
            take = min(room, left[q], max(LEAST_PIECE, int(deficit[q])))
            served.append((q, take))
            deficit[q] -= take
            left[q] -= take
            room -= take
    return served


def _plan_stream(tokens: dict[str, int], window: int, done: dict[str, int], base: int = 0) -> list[Phase]:
    """Phases of one stream in which every queue lasts to the end; ``done`` counts the tokens planned."""
    phases = []
    while tokens:
        total = sum(tokens.values())
        size = min(total, window * CYCLE_WINDOWS)
        quotas = {q: size * n // total for q, n in tokens.items()}
        # Below half of the mean, so that the small queues are less than half of all tokens.
        least = min(LEAST_PIECE, size // (2 * len(tokens)))
        small = {q: n for q, n in tokens.items() if quotas[q] < least} if size < total else {}
        if small:
            large = {q: n for q, n in tokens.items() if q not in small}
            inner, outer = sum(small.values()), sum(large.values())
            count = max(1, inner // LEAST_PIECE)
            pieces = Marks(0, count, *divmod(inner, count))
            gaps = Marks(outer // count // 2, count, *divmod(outer, count))
            for part, is_small in ((large, False), (small, True)):
                for phase in _plan_stream(part, min(window, LEAST_PIECE) if is_small else window, done):
                    phase.insertions += (Insertion(pieces, gaps, is_small, base),)
                    phases.append(phase)
            return phases
        quotas = {q: n for q, n in quotas.items() if n}
        cycles = min(tokens[q] // n for q, n in quotas.items())
        slots: dict[str, list[tuple[int, int]]] = {q: [] for q in quotas}
        used, at = dict.fromkeys(quotas, 0), 0
        for q, n in serve_cycle(quotas, window):
            slots[q].append((used[q], at))
            used[q] += n
            at += n
        phases.append(Phase(base, cycles, at, {q: done[q] for q in quotas}, quotas,
                            {q: tuple(np.array(s, np.int64).T) for q, s in slots.items()}))
        base += at * cycles
        for q, n in quotas.items():
            done[q] += n * cycles
        tokens = {q: left for q, n in tokens.items() if (left := n - quotas.get(q, 0) * cycles)}
    return phases


def plan_phases(tokens: dict[str, int], window: int,
                shares: dict[str, float] | None = None) -> list[Phase]:
    """Phases that use up every queue. ``shares`` are targets, by default the queues' sizes.

    With targets of one's own, a source that runs out leaves its share to the others.
    """
    left, origin, phases = {q: n for q, n in tokens.items() if n > 0}, 0, []
    done = dict.fromkeys(left, 0)
    while left:
        weight = {q: w for q in left if (w := (shares or left).get(q, 0)) > 0} or dict(left)
        # Until the first of them runs out, all get their shares.
        first = min(weight, key=lambda q: left[q] / weight[q])
        part = {q: min(left[q], round(left[first] * (w / weight[first]))) for q, w in weight.items()}
        part = {q: n for q, n in part.items() if n}
        for phase in _plan_stream(part, window, done):
            phase.origin += origin
            phases.append(phase)
        origin += sum(part.values())
        left = {q: rest for q, n in left.items() if (rest := n - part.get(q, 0))}
    return phases


def cut(phases: list[Phase], queue: str, start: int, length: int, window: int
        ) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens [start, start + length) of a queue go: piece starts and stream positions."""
    own = [p for p in phases if queue in p.quotas]
    at, end = start, start + length
    starts, places = [], []
    k = bisect_right([p.starts[queue] for p in own], at) - 1
    while at < end:
        p = own[k]
        quota, (inner, outer), first = p.quotas[queue], p.slots[queue], p.starts[queue]
        stop = min(end, first + quota * p.cycles)
        lo, hi = at - first, stop - first
        g = np.arange(lo // quota * len(inner), -(-hi // quota) * len(inner))
        cycle, slot = np.divmod(g, len(inner))
        s, place = cycle * quota + inner[slot], p.base + cycle * p.length + outer[slot]
        a, b = np.searchsorted(s, lo, side="right") - 1, np.searchsorted(s, hi)
        s, place = s[a:b], place[a:b]
        place[0] += lo - s[0]
        s[0] = lo
        for insertion in p.insertions:
            s, place = insertion.place(s, place, hi)
        starts.append(s + first)
        places.append(place + p.origin)
        at, k = stop, k + 1
    s, place = np.concatenate(starts), np.concatenate(places)
    # A piece that crosses the end of a window is cut there.
    room = window - place % window
    long = np.diff(s, append=end) > room
    return (np.insert(s, np.flatnonzero(long) + 1, (s + room)[long]),
            np.insert(place, np.flatnonzero(long) + 1, (place + room)[long]))


def _tokenize(definition: str, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("queue", pa.string()), ("part", pa.int64()),
                        ("first", pa.int64()), ("tokens", pa.int64()), ("ids", pa.large_binary())])

    def run(batches):
        words, part = WordIds(definition), TaskContext.get().partitionId()
        queued: dict[str, int] = {}
        for batch in batches:
            for first, ids, offsets in words.encode(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                queues = rows.column("queue").to_pylist()
                texts, begins, lengths = [], [], (np.diff(offsets) + 1).tolist()
                for k, q in enumerate(queues):
                    piece = np.append(ids[offsets[k]:offsets[k + 1]], end_id)
                    # Ids below 65,536 take two bytes each on disk.
                    texts.append(piece.astype("<u2" if piece.max() < 1 << 16 else "<u4").tobytes())
                    begins.append(queued.get(q, 0))
                    queued[q] = begins[-1] + lengths[k]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(queues, pa.string()), pa.array([part] * len(queues)),
                     pa.array(begins, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(texts, pa.large_binary())], schema=schema)

    return run


def _cut_documents(phases: list[Phase], window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches):
        for batch in batches:
            docs, starts, lengths, pieces, sizes, places = [], [], [], [], [], []
            for doc, queue, first, n, ids in zip(*[batch.column(c).to_pylist() for c in
                                                   ("doc_id", "queue", "first", "tokens", "ids")]):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4").tobytes()
                s, place = cut(phases, queue, first, n, window)
                s = (s - first).tolist()
                ends = [*s[1:], n]
                docs += [doc] * len(s)
                sizes += [n] * len(s)
                starts += s
                lengths += [b - a for a, b in zip(s, ends)]
                pieces += [ids[4 * a:4 * b] for a, b in zip(s, ends)]
                places.append(place)
            if docs:
                at = np.concatenate(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(pieces, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(at // window), pa.array(at % window)], schema=schema)

    return run


def _queues(docs: DataFrame, targeted: list[str]):
    """The queue of a document: its source, or a shared one where there are very many without a target."""
    top = (docs.where("source is not null").groupBy("source").count()
           .orderBy(F.desc("count"), "source").limit(MOST_QUEUES).select("source").collect())
    named = F.concat(F.lit("="), F.col("source"))
    shared = F.concat(F.lit("#"), F.pmod(F.xxhash64("source"), F.lit(MOST_QUEUES)).cast("string"))
    if len(top) == MOST_QUEUES:
        named = F.when(F.col("source").isin([*targeted, *[r[0] for r in top]]), named).otherwise(shared)
    return F.coalesce(named, F.lit("null"))


def pack_documents(docs: DataFrame, definition: str, window: int = 2048, end_id: int = 1,
                   shares: dict[str, float] | None = None) -> DataFrame:
    """Pack all ``docs`` (doc_id, text, source) into windows of exactly ``window`` tokens.

    ``definition`` is a word tokenizer's JSON; ``end_id`` closes each document. ``shares``
    gives target proportions by source; by default each source gets its share of all tokens, so
    that all of them last to the end; beyond the largest ones, sources without a target share
    queues, and last as long as their documents there. Returns the pieces: doc_id, start and length within the
    document, ids (little-endian 32-bit), doc_tokens, sequence_id and offset. Every token
    is in one piece, and only the last window can have room left. A null or empty text is its
    closing id; a null source is a source of its own; rows with equal ids are packed one by
    one; an empty table gives no pieces. Other columns are ignored.
    """
    queue = _queues(docs, [q for q in shares or {} if q is not None])
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", queue.alias("queue"))
    tokens = stored(texts.mapInArrow(
        _tokenize(definition, end_id),
        "doc_id bigint, queue string, part bigint, first bigint, tokens bigint, ids binary"), "tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("tokens").alias("n"))
    before = stored(parts.select("queue", "part", "n", (F.sum("n").over(
        Window.partitionBy("queue").orderBy("part")) - F.col("n")).alias("before")), "queue_parts")
    sizes = {r[0]: r[1] for r in before.groupBy("queue").agg(F.sum("n")).collect()}
    targets = {"null" if q is None else f"={q}": w for q, w in shares.items()} if shares else None
    phases = plan_phases(dict(sorted(sizes.items())), window, targets)
    return (tokens.join(small_side(before.drop("n")), ["queue", "part"])
            .select("doc_id", "queue", (F.col("first") + F.col("before")).alias("first"), "tokens", "ids")
            .mapInArrow(_cut_documents(phases, window),
                        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                        "sequence_id bigint, offset bigint"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, each with the corpus's mix of sources."""
    pieces = pack_documents(read_rows(spark, folder, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
