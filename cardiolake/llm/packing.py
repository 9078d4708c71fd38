"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised whole and cut only where they exceed a sequence. The
pieces are dealt into random groups, and each group is packed on its own: best
fit places the pieces as they come, then a local search moves them between
underfull sequences, or exchanges one for one or two others. Every step makes a
fuller sequence fuller at the cost of an emptier one (the sum of squared fills
grows), until sequences run empty.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardiolake.llm.common import store

#: Ids of so many distinct words are remembered by a Python worker before it starts afresh.
REMEMBERED = 800_000
#: Pieces that are packed together; about one sequence in each group stays underfull.
GROUP_PIECES = 4096
#: A mark after a letter and before white space is a word of its own to these tokenizers.
_APART = re.compile(r"(?<=[^\W\d_])([.,!?;:])(?=\s)")
#: A comma or full stop that ends a run of marks, which has to stay whole.
_RUN = re.compile(r"(?:[^\w\s]|_)[.,] ")
#: Below these characters, letters are composed and lower-cased one by one, whatever stands around them.
_INVOLVED = re.compile("[\u0130\u0300-\U0010ffff]|<\\|")
#: White space to Python's `split` that tokenizers may take for text.
_CONTROLS = "\x1c\x1d\x1e\x1f"


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that part words from punctuation and drop white space.

    The ids of a text are then those of its words, which repeat a lot, so each
    word is tokenised once and remembered. New words are tokenised together,
    with a zero character, a token of its own, between them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._lowers = '"Lowercase"' in definition
        self._known: dict[str, bytes] = {}
        self._mark = self._ids("\0")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        if len(self._mark) == 1 and not any("\0" in w for w in words):
            ids = self._ids(" \0 ".join(words))
            ends = [*np.flatnonzero(ids == self._mark).tolist(), len(ids)]
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, ends, strict=True):
                self._known[word] = packed[4 * start:4 * end]
                start = end + 1
        else:
            self._known.update((w, self._ids(w).tobytes()) for w in words)

    def packed_ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in _CONTROLS):
            return self._ids(text).tobytes()
        if self._lowers and ("<|" not in text if text.isascii() else not _INVOLVED.search(text)):
            text = text.lower()  # as the tokenizer will: fewer different words
        if _RUN.search(text):
            text = _APART.sub(r" \1", text)
        else:
            text = text.replace(". ", " . ").replace(", ", " , ")
        words, known = text.split(), self._known
        if new := [w for w in dict.fromkeys(words) if w not in known]:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker: what it has learned serves all tasks that the worker runs."""
    return WordTokenizer(definition)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text",
                     end: int = 0) -> DataFrame:
    """Every document as pieces of at most `capacity` tokens: its ids, then the id `end`.

    One row per piece: the key, `piece` (from 0), `start` (ids before it),
    `length` and `ids_crc32` (of the ids as little-endian unsigned 32-bit
    numbers). Only longer documents are cut, into full pieces and a last one. A
    null text counts as empty, so it is a single piece with the closing id.
    `tokenizer` is the definition itself (JSON), not a path on the executors.
    """
    closing = struct.pack("<I", end)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for content in batch:
                ids = words.packed_ids(content or "") + closing
                parts = (ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))
                rows.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in parts])
            yield pd.Series(rows)

    pieces = F.pandas_udf(cut, "array<struct<length: bigint, ids_crc32: bigint>>").asNondeterministic()
    return (docs.select(F.col(key), pieces(F.col(text)).alias("pieces"))
            .select(key, F.posexplode("pieces").alias("piece", "p"))
            .select(key, "piece", (F.col("piece").cast("long") * capacity).alias("start"), "p.length", "p.ids_crc32"))


class _Bins:
    """Sequences under construction: the lengths in each, and what each could give back in an exchange.

    `sums` holds, for every underfull bin, 0 and the sums of each one and each
    two of its pieces, sorted by bin and sum, so that one search finds the best
    exchange with all bins.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []
        self._place(lengths.tolist())
        self.fills = np.array([sum(b) for b in self.items], np.int64)
        parts = [self._sums(i) for i in range(len(self.items)) if self.fills[i] < capacity]
        self.sums = np.concatenate([*parts, [np.iinfo(np.int64).max]])  # a last one, so that every search finds something

    def _place(self, lengths: list[int]) -> None:
        """Put each piece, as it comes, into the fullest bin that has room for it."""
        with_space: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        spaces = 0  # bit n is set if a bin has n tokens left
        for n in lengths:
            if fitting := spaces >> n:
                space = n + (fitting & -fitting).bit_length() - 1
                i = with_space[space].pop()
                if not with_space[space]:
                    spaces ^= 1 << space
                self.items[i].append(n)
            else:
                space, i = self.capacity, len(self.items)
                self.items.append([n])
            left = space - n
            with_space[left].append(i)
            spaces |= 1 << left

    def _sums(self, i: int) -> np.ndarray:
        inside = self.items[i]
        sums = {0, *inside, *map(sum, combinations(inside, 2))} if len(inside) < 50 else {0, *inside, *map(sum, combinations(
            [n for n, times in Counter(inside).items() for _ in range(min(times, 2))], 2))}
        return np.array(sorted(sums), np.int64) + i * (self.capacity + 1)

    def _renew(self, i: int) -> None:
        start, end = np.searchsorted(self.sums, [i * (self.capacity + 1), (i + 1) * (self.capacity + 1)])
        own = self._sums(i) if 0 < self.fills[i] < self.capacity else self.sums[:0]
        self.sums = np.concatenate([self.sums[:start], own, self.sums[end:]])

    def improve(self) -> int:
        """Local search: empty the emptiest bins into the gaps of fuller ones. Returns the number of steps.

        Ends when no fewer bins could hold everything, or when no bin allows a step.
        """
        least, count, steps = -(-int(self.fills.sum()) // self.capacity), len(self.items), 0
        stuck, stepped = np.zeros(len(self.items), bool), False
        while count > least:
            usable = np.flatnonzero((self.fills > 0) & (self.fills < self.capacity) & ~stuck)
            if not len(usable):
                if not stepped:
                    break
                stuck[:], stepped = False, False  # what was stuck may fit bins that have changed since
                continue
            source = int(usable[np.argmin(self.fills[usable])])
            if not (step := self._step(source)):
                stuck[source] = True
                continue
            target, given, taken = step
            for n in taken:
                self.items[target].remove(n)
            self.items[target].append(given)
            self.items[source].remove(given)
            self.items[source].extend(taken)
            moved = given - sum(taken)
            self.fills[target] += moved
            self.fills[source] -= moved
            self._renew(target)
            self._renew(source)
            stuck[target], stepped = False, True
            count -= not self.items[source]
            steps += 1
        self.items = [b for b in self.items if b]
        return steps

    def _step(self, source: int) -> tuple[int, int, list[int]] | None:
        """The move or exchange that leaves another, fuller bin the least space: (bin, piece it gets, pieces it gives back)."""
        others = np.flatnonzero((self.fills >= self.fills[source]) & (self.fills < self.capacity))
        others = others[others != source]
        spaces, bases = self.capacity - self.fills[others], others * (self.capacity + 1)
        best, found = self.capacity + 1, None
        for piece in sorted(set(self.items[source]), reverse=True):
            # the smallest sum that makes enough room
            at = np.searchsorted(self.sums, bases + np.maximum(piece - spaces, 0))
            back = self.sums[at] - bases
            left = np.where(back < piece, spaces - piece + back, self.capacity + 1)
            if len(left) and (least := int(left.min())) < best:
                i = int(left.argmin())
                best, found = least, (int(others[i]), piece, int(back[i]))
                if not best:
                    break
        return (found[0], found[1], self._pieces(found[0], found[2])) if found else None

    def _pieces(self, i: int, total: int) -> list[int]:
        """None, one or two pieces of a bin with this sum."""
        inside = self.items[i]
        if not total or total in inside:
            return [total] if total else []
        first = next(n for n in inside if total - n in inside and (2 * n != total or inside.count(n) > 1))
        return [first, total - first]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece; within a bin there is no gap."""
    bins = _Bins(lengths[lengths < capacity], capacity)
    bins.improve()
    bin_of, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.flatnonzero(lengths >= capacity)
    bin_of[full] = np.arange(len(full))
    order = np.argsort(lengths, kind="stable")
    at = np.searchsorted(lengths[order], np.arange(capacity + 1)).tolist()  # the next unplaced piece of each length
    for number, inside in enumerate(bins.items, len(full)):
        used = 0
        for n in inside:
            row = order[at[n]]
            at[n] += 1
            bin_of[row], offset[row] = number, used
            used += n
    return bin_of, offset


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`.

    Groups are dealt at random, so none depends on keys, sources or how often a
    text repeats, and a task holds only one group. The draw is stored with the
    pieces: a task that is repeated packs the same ones.
    """
    dealt = store(pieces.withColumn("__draw", F.rand(7)), "pieces")
    groups = max(1, -(-dealt.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("__draw")
        bin_of, offset = pack_lengths(group["length"].to_numpy(), capacity)
        first = int(group["__group"].iloc[0]) << 32
        return group.assign(sequence_id=first + bin_of, offset=offset).drop(columns=["__group", "__draw"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (dealt.withColumn("__group", F.floor(F.col("__draw") * groups))
            .groupBy("__group").applyInPandas(pack, f"{schema}, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenise all documents and place their pieces in sequences of at most `capacity` tokens.

    Returns one row per piece (see `tokenized_pieces`) with `sequence_id` and
    `offset`. Repeated rows are packed as often as they occur; an empty table
    gives an empty result. The pieces, a few numbers each, are stored before
    packing, so nothing is tokenised twice.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer, capacity, key, text), capacity)
