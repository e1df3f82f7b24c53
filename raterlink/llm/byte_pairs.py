"""Byte-pair encoding by dynamic programming over byte prefixes.

For every prefix of a byte string exactly one token can end its encoding: the
one that may follow the last token of what lies before it.  Storing that token
for each prefix gives the encoding of every prefix at once.  Appending bytes
only adds entries, and after an edit the entries are computed anew just until
they agree with the old ones.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_MAX_CACHED = 500_000
_NEVER = 1 << 60


class BytePairs:
    """A vocabulary of byte strings with ranks; the pair of lowest rank is merged first, leftmost if equal."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._merges: dict[int, tuple[list, list, list] | None] = {}
        self.known_fits: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> tuple[list[bytes], list[int], list[bytes], list[bytes]]:
        """The parts that merging leaves of a short string, and what happened on the way:
        the rank of each merge, and the first and last part before each and at the end."""
        parts = [data[i : i + 1] for i in range(len(data))]
        merged, first, last = [], parts[:1], parts[-1:]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            merged.append(rank)
            first.append(parts[0])
            last.append(parts[-1])
        return parts, merged, first, last

    def _history(self, token: int) -> tuple[list, list, list] | None:
        """How merging builds a token; None for one that it never builds."""
        if token not in self._merges:
            parts, merged, first, last = self.merge(self.token_bytes[token])
            self._merges[token] = (merged + [_NEVER], first, last) if len(parts) == 1 else None
        return self._merges[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: no merge joins parts of both (left -1: none before)."""
        known = self.known_fits.get((left, right))
        if known is None:
            if len(self.known_fits) > 4 * _MAX_CACHED:
                self.known_fits.clear()
            known = self.known_fits[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        after = self._history(right)
        if after is None or left < 0:
            return after is not None
        left_ranks, _, ends = self._history(left)
        right_ranks, starts, _ = after
        i = j = 0
        while True:  # both sides merge by themselves until the pair at the border comes first
            across = self.ranks.get(ends[i] + starts[j], _NEVER)
            if across < left_ranks[i] and across <= right_ranks[j]:
                return False
            if left_ranks[i] == right_ranks[j] == _NEVER:
                return True
            if left_ranks[i] <= right_ranks[j]:
                i += 1
            else:
                j += 1


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", array("q")
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self._extend(len(self.data), None, 0)

    def _extend(self, size: int, tail: array | None, edited: int) -> None:
        """Find the last token of each further prefix up to ``size`` bytes.

        With ``tail``, the entries of the old text from byte ``edited`` on, stop
        where as many entries agree as later ones can depend on.
        """
        data, last, longest = self.data, self.last, self.pairs.longest
        token_at, known, fits = self.pairs.ranks.get, self.pairs.known_fits.get, self.pairs.fits
        agreed = 0
        for end in range(len(last) + 1, size + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_at(data[start:end])
                if token is not None:
                    before = last[start - 1] if start else -1
                    fit = known((before, token))
                    if fits(before, token) if fit is None else fit:
                        last.append(token)
                        break
            if tail is not None and end > edited:
                agreed = agreed + 1 if tail[end - 1 - edited] == last[-1] else 0
                if agreed >= longest:
                    last.extend(tail[end - edited :])
                    return

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``."""
        tail = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start:]
        self._extend(len(self.data), tail, start + len(new))

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.pairs.token_bytes[found[-1]])
        return found[::-1]


class TextEncoder(dict):
    """Encodes texts match by match of the split pattern, remembering recent matches.

    The keys are matches, the values their ids as little-endian 32-bit integers.
    """

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs, self.matches = pairs, regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, match: str) -> bytes:
        if len(self) >= _MAX_CACHED:
            self.clear()
        data = match.encode()
        whole = self.pairs.ranks.get(data)  # a match that is a token stays one
        ids = [whole] if whole is not None else PrefixTokens(self.pairs, data).ids()
        found = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(match) < 100:
            self[match] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.matches(text))) if text else b""

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pairs.token_bytes.__getitem__, memoryview(ids).cast("I")))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(BytePairs(read_ranks(path)))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole text as little-endian 32-bit integers.

    No special tokens are recognised or added; a null or empty text has no ids.
    ``ranks_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks_path)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary"
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks_path)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
