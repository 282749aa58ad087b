"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: each partition keeps a fixed number of open windows. The rest
of a document that fills no sequence by itself goes to the open window it fits best. When it
fits none, its head fills up the fullest window, which is then emitted. The windows left at
the end are merged; what remains of them is cut into sequences whose lengths are powers of
two, which need no padding.

Documents are tokenised where they are read: no text is shuffled, and a lost task is simply
run again with the same result.
"""

from __future__ import annotations

import array
import os
import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_LENGTH = 4096
OPEN_WINDOWS = 16
END_OF_DOCUMENT = 2
ID_BYTES = 4

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])

# Words whose ids a worker remembers, in some 40 MB. Beyond it, it forgets those that it has not met for longest.
REMEMBERED_WORDS = 250_000
# Bytes of ids that a worker gathers before it hands rows to Spark.
BATCH_BYTES = 8_000_000


class WordTokenizer:
    """Token ids of a text, for tokenizers that never join characters across white space.

    The ids of each word are remembered, since most words of a corpus recur. To have fewer of them,
    the marks after a word's last letter are a word of their own, for those marks that the tokenizer is seen to split
    off, and A-Z are lower-cased if they are all the same to it. Words of letters alone are encoded many at a
    time, separated by spaces.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.ignores_case = self._one(string.ascii_uppercase) == self._one(string.ascii_lowercase)
        # The model alone serves for words of a-z, if nothing else is done to these letters.
        letters = string.ascii_lowercase if self.ignores_case else string.ascii_letters
        self.plain_tokenizer = Tokenizer(self.tokenizer.model)
        self.plain_tokenizer.pre_tokenizer = WhitespaceSplit()
        if self.plain_tokenizer.encode(letters, add_special_tokens=False).ids != self.tokenizer.encode(letters, add_special_tokens=False).ids:
            self.plain_tokenizer = self.tokenizer
        # Added tokens are found in the text as it stands, in their own case.
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = "".join(re.escape(m) for m in string.punctuation if self._splits_off(m) and self._splits_off(m + ".," + m))
        self.last_marks = re.compile(rb"[%b](?<=[A-Za-z].)[%b]*(?!\S)" % (marks.encode(), marks.encode())) if marks else None

    def _one(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _splits_off(self, marks: str) -> bool:
        return self._one("word" + marks) == self._one("word") + self._one(marks)

    def _learn_together(self, tokenizer: Tokenizer, words: list[bytes]) -> None:
        """Encode words of letters in one go. They stay unknown if the tokenizer takes any of them apart."""
        found = tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False)
        owners = np.array(found.word_ids)
        cuts = [0, *((np.flatnonzero(owners[1:] != owners[:-1]) + 1) * ID_BYTES).tolist(), len(owners) * ID_BYTES]
        if len(cuts) == len(words) + 1:
            ids = array.array("I", found.ids).tobytes()
            self.known.update(zip(words, [ids[a:b] for a, b in pairwise(cuts)], strict=True))

    def _learn(self, words: set[bytes]) -> None:
        plain = [w for w in words if w.isalpha()]
        if plain:
            self._learn_together(self.plain_tokenizer, plain)
        accented = [w for w in words if not w.isascii() and w.decode().isalpha()]
        if accented:
            self._learn_together(self.tokenizer, accented)
        for word in words.difference(self.known):
            self.known[word] = self._one(word.decode())

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        data = text.encode()
        if self.ignores_case:
            data = data.lower()
            if any(token in data for token in self.added):
                return self._one(text)
        if self.last_marks:
            data = self.last_marks.sub(rb" \g<0>", data)
        words = data.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_WORDS // 2:
                self.known, self.older = {}, self.known
                new = set(words)
            met = self.older.keys() & new
            self.known.update(zip(met, map(self.older.__getitem__, met), strict=True))
            self._learn(new - met)
        return b"".join(map(self.known.__getitem__, words))


@cache
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, which keeps its words from task to task."""
    return WordTokenizer(path)


class Window:
    """An open sequence: pieces of documents and the number of their ids."""

    __slots__ = ("pieces", "used")

    def __init__(self) -> None:
        self.pieces: list[tuple[int | None, int, bytes, int]] = []
        self.used = 0

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        self.pieces.append((doc_id, start, ids, total))
        self.used += len(ids) // ID_BYTES


def pack(documents: Iterator[tuple[int | None, bytes]], length: int, windows: int) -> Iterator[Window]:
    """Finished sequences of the documents (id, token ids), in bounded memory."""
    size = length * ID_BYTES
    opened: list[Window] = []
    for doc_id, ids in documents:
        total, at = len(ids) // ID_BYTES, 0
        while len(ids) - at >= size:
            full = Window()
            full.add(doc_id, at // ID_BYTES, ids[at : at + size], total)
            yield full
            at += size
        if at == len(ids):
            continue
        rest = len(ids) // ID_BYTES - at // ID_BYTES
        fitting = [w for w in opened if w.used + rest <= length]
        if fitting:
            target = max(fitting, key=lambda w: w.used)
        elif len(opened) < windows:
            target = Window()
            opened.append(target)
        else:
            fullest = max(opened, key=lambda w: w.used)
            cut = at + (length - fullest.used) * ID_BYTES
            fullest.add(doc_id, at // ID_BYTES, ids[at:cut], total)
            yield fullest
            opened.remove(fullest)
            at, target = cut, Window()
            opened.append(target)
        target.add(doc_id, at // ID_BYTES, ids[at:], total)
        if target.used == length:
            yield target
            opened.remove(target)
    yield from merge(opened, length)


def merge(opened: list[Window], length: int) -> Iterator[Window]:
    """The ids of the open windows in full sequences, then in falling powers of two."""
    left = sum(w.used for w in opened)
    room = 0
    current = Window()
    for doc_id, start, ids, total in (p for w in opened for p in w.pieces):
        at = 0
        while at < len(ids):
            if not room:
                room = length if left >= length else 1 << (left.bit_length() - 1)
                left -= room
            taken = ids[at : at + room * ID_BYTES]
            current.add(doc_id, start + at // ID_BYTES, taken, total)
            at += len(taken)
            room -= len(taken) // ID_BYTES
            if not room:
                yield current
                current = Window()


def packed_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SEQUENCE_LENGTH,
    windows: int = OPEN_WINDOWS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``ids`` holds the piece's token ids (little-endian unsigned 32-bit), ``start`` the number
    of its document's ids before it, ``doc_tokens`` all ids of the document with ``end_id`` at
    its end, and ``offset`` its place in sequence ``sequence_id``. Every id lies in exactly one
    piece. A sequence is full, or its length is a power of two.

    A null or empty text gives the end id alone. Ids may be null or repeated: each row is a
    document of its own. Memory does not depend on the number of documents, only on the longest.
    """
    end = array.array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        base = TaskContext.get().partitionId() << 36

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield doc_id.as_py(), tokenizer.ids(text.as_py() or "") + end

        rows: list[tuple] = []
        held = 0
        for number, sequence in enumerate(pack(documents(), length, windows)):
            offset = 0
            for doc_id, start, ids, total in sequence.pieces:
                n = len(ids) // ID_BYTES
                rows.append((doc_id, start, n, ids, total, base + number, offset))
                offset += n
            held += offset * ID_BYTES
            if held > BATCH_BYTES:
                yield to_batch(rows)
                rows, held = [], 0
        if rows:
            yield to_batch(rows)

    source = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    return source.mapInArrow(run, PIECES)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), SCHEMA, strict=True)], schema=SCHEMA
    )
