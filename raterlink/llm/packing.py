"""Packing of tokenised examples into training sequences under several limits.

Each sequence has room for a number of tokens, of segments and of tokens that
bear loss.  An example goes to the open sequence whose free room points most in
the direction of its needs: the one with the greatest dot product of the two
vectors, each limit counting as one.  Where an example fits nowhere it is cut,
so that sequences fill up to the last token.

Every task packs its own rows: no example is shuffled, a task that is run again
packs the same way, and at most one sequence in a task stays partly filled for
want of tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlink.llm.byte_pairs import SPLIT_PATTERN, read_ranks

_PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)


@dataclass(frozen=True)
class Limits:
    """Room of one sequence, and how many sequences a task keeps open at once."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    open_sequences: int = 8


@dataclass(frozen=True)
class Segment:
    """Part of an example: its ids from ``start`` of ``total``, and which of them bear loss."""

    key: int
    ids: np.ndarray
    bears_loss: np.ndarray
    start: int
    total: int
    offset: int = 0


@dataclass
class Sequence:
    number: int
    tokens: int = 0
    loss_tokens: int = 0
    segments: list[Segment] = field(default_factory=list)


class Packer:
    """Places examples one by one; ``add`` and ``finish`` yield completed sequences."""

    def __init__(self, limits: Limits):
        self.limits, self.open, self.count = limits, [], 0

    def _room(self, sequence: Sequence) -> tuple[float, float, float]:
        """Free room as shares of the limits on tokens, segments and loss-bearing tokens."""
        limits = self.limits
        return (1 - sequence.tokens / limits.tokens, 1 - len(sequence.segments) / limits.segments,
                1 - sequence.loss_tokens / limits.loss_tokens)

    def _choose(self, tokens: int, loss_tokens: int) -> Sequence:
        """The open sequence with the greatest dot product of needs and room.

        One with room for the whole example comes first, then a new one while few
        are open, then any: the example is cut there.
        """
        limits = self.limits
        needs = (tokens / limits.tokens, 1 / limits.segments, loss_tokens / limits.loss_tokens)
        scored = []
        for i, sequence in enumerate(self.open):
            room = self._room(sequence)
            fits = (sequence.tokens + tokens <= limits.tokens
                    and sequence.loss_tokens + loss_tokens <= limits.loss_tokens)
            scored.append((fits, sum(a * b for a, b in zip(needs, room, strict=True)), -i))
        best = max(scored, default=(False, 0, 0))
        if not best[0] and len(self.open) < limits.open_sequences:
            self.open.append(Sequence(self.count))
            self.count += 1
            return self.open[-1]
        return self.open[-best[2]]

    def add(self, example: Segment) -> Iterator[Sequence]:
        limits, done = self.limits, 0
        while done < len(example.ids):
            bearing = np.cumsum(example.bears_loss[done : done + limits.tokens])
            target = self._choose(min(len(example.ids) - done, limits.tokens), int(bearing[-1]))
            fit = min(len(bearing), limits.tokens - target.tokens)
            fit = int(np.searchsorted(bearing[:fit], limits.loss_tokens - target.loss_tokens, "right"))
            if fit:
                part = slice(done, done + fit)
                target.segments.append(Segment(example.key, example.ids[part], example.bears_loss[part],
                                               example.start + done, example.total, target.tokens))
                target.tokens += fit
                target.loss_tokens += int(bearing[fit - 1])
                done += fit
            if not fit or target.tokens == limits.tokens or len(target.segments) == limits.segments:
                self.open.remove(target)
                yield target

    def finish(self) -> Iterator[Sequence]:
        """Pour the sequences that are still open into as few as possible."""
        held, self.open = self.open, []
        self.limits = replace(self.limits, open_sequences=1)
        for sequence in held:
            for segment in sequence.segments:
                yield from self.add(segment)
        yield from self.open
        self.open = []


@functools.lru_cache(maxsize=4)
def _tokenizer(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}
    )


def _batch(sequences: list[Sequence], base: int) -> pa.RecordBatch:
    rows = [
        (x.key, x.start, len(x.ids), x.ids.tobytes(), x.total, base + sequence.number, x.offset,
         int(np.count_nonzero(x.bears_loss)))
        for sequence in sequences
        for x in sequence.segments
    ]
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
    names = [column.split()[0] for column in _PIECES.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _bearing(tokenizer: tiktoken.Encoding, ids: list[int], spans: list[dict] | None) -> np.ndarray:
    """Which ids, and the end id after them, start inside a span of characters; the end id follows the last one."""
    text, starts = tokenizer.decode_with_offsets(ids)
    inside = np.zeros(len(text) + 1, np.int32)
    for span in spans or []:
        inside[span["start"]] += 1
        inside[span["end"]] -= 1
    learned = np.cumsum(inside)[:-1] > 0
    return np.append(learned[np.array(starts, int)], learned[-1:].any())


def pack_documents(
    docs: DataFrame, ranks_path: str, end_id: int = 1, limits: Limits = Limits(), loss_spans: str | None = None
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and pack them; one row for each piece.

    ``doc_id``, ``start`` and ``length`` say which of the document's ``doc_tokens``
    ids the piece holds, ``ids`` has them as little-endian 32-bit integers, and
    ``sequence_id`` and ``offset`` say where it lies.  All tokens of a document
    bear loss but its first, which nothing predicts.  A null or empty text is
    just the end id.  Repeated rows are packed as often as they occur.

    With instruction data only part of a text is to be learned.  ``loss_spans`` names
    a column that lists these parts as ``start, end`` in characters; the others
    count towards the limit on tokens only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(ranks_path), Packer(limits)
        base = TaskContext.get().partitionId() << 33
        done: list[Sequence] = []
        for batch in batches:
            for key, text, *spans in zip(*batch.columns, strict=True):
                plain = tokenizer.encode_ordinary(text.as_py() or "")
                ids = np.array([*plain, end_id], "<u4")
                bears_loss = np.arange(len(ids)) > 0
                if spans:
                    bears_loss &= _bearing(tokenizer, plain, spans[0].as_py())
                done += packer.add(Segment(key.as_py(), ids, bears_loss, 0, len(ids)))
                if len(done) > 500:
                    yield _batch(done, base)
                    done = []
        yield _batch(done + list(packer.finish()), base)

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    spans = [F.col(loss_spans).alias("spans")] if loss_spans else []
    return docs.select(*columns, *spans).mapInArrow(run, _PIECES)
