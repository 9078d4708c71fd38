"""Fill-in-the-middle training texts: a passage is moved to the end, where a model learns to supply it.

A transformed text is never put together in memory. Its parts are cut into
pieces of whole units, each keyed by its document and its place in the output.
One exchange sorts the pieces of every document, and a digest runs over them as
they stream by. The same pieces, told apart by the markers in the output, are
then sorted back into the order of the original, without a second exchange, and
a digest of the restored text proves that nothing was lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby

from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in a transformed text: with the prefix or the suffix first.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
#: How often a text is transformed, and how often the suffix then comes first, in per cent.
TRANSFORMED, SUFFIX_FIRST = 50, 80
#: A piece has so many units, the last one of a part fewer.
PIECE_UNITS = 4096
#: A sorting task is dealt about so many bytes of text.
TASK_BYTES = 128 << 20
#: `bytes.split` parts words at these characters, as the units do.
_SPACES = b" \t\n\r\x0b\x0c"


def count_units(text: bytes) -> int:
    """Units of a text: each word with the white space before it, and white space at the end."""
    return len(text.split()) + (text[-1:] in _SPACES if text else 0)


def units_end(text: bytes, units: int) -> int:
    """Where the first `units` units of a text end, in bytes."""
    rest = text.split(None, units)[units:]
    if rest:
        return len(text[:len(text) - len(rest[0])].rstrip())
    return len(text) if count_units(text) <= units else len(text.rstrip())


def plan(text: bytes, key: object, seed: int = 42) -> tuple[int, str, int, int]:
    """Units, form and where prefix and middle end (in bytes), drawn from a hash of seed and key."""
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    a, b, transform, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    units = count_units(text)
    if not text or transform % 100 >= TRANSFORMED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, PLAIN, 0, 0
    first, second = sorted((a % (units + 1), b % (units + 1)))
    start = units_end(text, first)
    return units, "spm" if order % 100 < SUFFIX_FIRST else "psm", start, start + units_end(text[start:], second - first)


def pieces(part: bytes, units: int = PIECE_UNITS) -> Iterator[bytes]:
    """A part in pieces of whole units."""
    while part:
        end = units_end(part, units)
        yield part[:end]
        part = part[end:]


def restore(output: str, form: str) -> str:
    """The original of a transformed text."""
    if form == PLAIN:
        return output
    parts, rest = {}, output.encode()
    marks = ORDERS[form]
    for mark, following in zip(marks, [*marks[1:], None], strict=True):
        part, _, rest = rest.removeprefix(mark).partition(following) if following else (rest, b"", b"")
        parts[mark] = part
    return b"".join(parts[mark] for mark in (PREFIX, MIDDLE, SUFFIX)).decode()


def _characters(text: bytes) -> int:
    return len(text.decode())


def emit(rows: Iterable[Row], task: int, seed: int) -> Iterator[tuple]:
    """The pieces of every row in output order: ((row, place), bytes), and first what is known about the row.

    An untouched text needs no assembly, so only its digest is sent.
    """
    for line, (key, text) in enumerate(rows):
        row, content = (task, line), (text or "").encode()
        units, form, start, end = plan(content, key, seed)
        if form == PLAIN:
            yield (row, 0), (key, units, form, None, None, sha256(content).hexdigest())
            continue
        yield (row, 0), (key, units, form, _characters(content[:start]), _characters(content[start:end]), None)
        parts, place = {PREFIX: content[:start], MIDDLE: content[start:end], SUFFIX: content[end:]}, 1
        for mark in ORDERS[form]:
            yield (row, place), mark
            for place, piece in enumerate(pieces(parts[mark]), place + 1):
                yield (row, place), piece
            place += 1


def assemble(sent: Iterable[tuple]) -> Iterator[tuple]:
    """Digest each output as its pieces stream by; key them by their place in the original.

    That place is the part, known by the marker before it, and the order within.
    """
    for row, own in groupby(sent, key=lambda piece: piece[0][0]):
        known, digest, part = next(own)[1], sha256(), 0
        for (_, place), piece in own:
            digest.update(piece)
            if piece in (PREFIX, MIDDLE, SUFFIX):
                part = (PREFIX, MIDDLE, SUFFIX).index(piece) + 1
            else:
                yield (row, (part, place)), piece
        yield (row, (0, 0)), (*known[:-1], known[-1] or digest.hexdigest())


def rebuild(sent: Iterable[tuple]) -> Iterator[tuple]:
    """Digest each restored text as its pieces stream by."""
    for _, own in groupby(sent, key=lambda piece: piece[0][0]):
        known, digest = next(own)[1], sha256()
        for _, piece in own:
            digest.update(piece)
        yield (*known, known[-1] if known[2] == PLAIN else digest.hexdigest())


def _by_row(key: Sequence) -> int:
    """Deal rows out evenly, whatever their keys and texts."""
    (task, line), _ = key
    return task * 1_000_003 + line


def _sorted_stream(sent: RDD, tasks: int, step: Callable[[Iterable[tuple]], Iterator[tuple]]) -> RDD:
    return sent.repartitionAndSortWithinPartitions(tasks, _by_row).mapPartitions(step, preservesPartitioning=True)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """Transform about half of all texts for infilling and prove that each can be restored.

    Returns a row for each row: `key`, `n` (units), `form` (`psm`, `spm`, or
    `plain` where the text stays as it is), `prefix_chars` and `middle_chars`
    (null if plain), and the SHA-256 of the output and of the text restored from it.

    What happens to a text depends on seed and key alone, so reruns agree. A null
    text counts as empty; empty texts and those that hold a marker stay plain. A
    null key is one like any other; repeated rows get a row each. Rows are told
    apart by where they are read, so `docs` has to be a stored table or a
    projection of one. Other columns have no influence.
    """
    rows = docs.select(key, text).rdd
    session = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = max(session.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    sent = rows.mapPartitionsWithIndex(lambda task, own: emit(own, task, seed))
    # the second sort finds the pieces dealt out as it needs them, so nothing moves again
    done = _sorted_stream(_sorted_stream(sent, tasks, assemble), tasks, rebuild)
    kind = docs.schema[key].dataType.simpleString()
    return session.createDataFrame(done, f"`{key}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                                         "output_sha256 string, restored_sha256 string", verifySchema=False)
