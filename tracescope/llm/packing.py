"""Packing of tokenised documents into training sequences of several lengths.

Each task packs the documents it reads, so texts are tokenised once and never
shuffled.  A document longer than the longest window fills whole windows; what
is left of it goes to the tier of the smallest window that holds it.  Windows
are opened for the longest pieces first and their gaps filled with the longest
piece that fits, which comes from a shorter tier; when none fits, one is cut to
fill the gap exactly and the rest of it goes down to the tier of its new length.
So every sequence is full but the last few of a task.  Sequences of one length
are dealt to steps of equal token counts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tracescope.llm.staging import documents
from tracescope.llm.tokens import END_OF_TEXT, encoder

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 65536
_FIRST_OF_TASK = 1 << 33  # sequences and steps of a task are numbered from its partition number times this

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window long, step_id long"
)


class Piece:
    """A run of one document's ids."""

    __slots__ = ("doc", "ids", "start", "total")

    def __init__(self, doc, ids: np.ndarray, start: int, total: int):
        self.doc, self.ids, self.start, self.total = doc, ids, start, total

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.ids[:length], self.start, self.total), Piece(self.doc, self.ids[length:], self.start + length, self.total)


class Packer:
    """Packs pieces into windows; ``rows`` collects a row per placed piece."""

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first: int = 0):
        self.windows = sorted(windows)
        self.longest = self.windows[-1]
        self.step_tokens = step_tokens
        self.waiting: dict[int, list[Piece]] = defaultdict(list)  # by length
        self.lengths = 0  # bit n is set while pieces of length n wait
        self.sequences, self.steps = count(first), count(first)
        self.open_steps: dict[int, tuple[int, int]] = {}  # window: step, tokens still free
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        piece = Piece(doc, ids, 0, len(ids))
        while len(piece.ids) >= self.longest:
            full, piece = piece.cut(self.longest)
            self._emit([full], self.longest)
        self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        if n := len(piece.ids):
            self.waiting[n].append(piece)
            self.lengths |= 1 << n

    def _take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths &= ~(1 << length)
        return piece

    def _window(self, length: int) -> int:
        return next(w for w in self.windows if w >= length)

    def _emit(self, pieces: list[Piece], window: int) -> None:
        step, free = self.open_steps.get(window, (-1, 0))
        if free < window:
            step, free = next(self.steps), self.step_tokens
        self.open_steps[window] = step, free - window
        sequence, offset = next(self.sequences), 0
        for p in pieces:
            n = len(p.ids)
            self.rows.append((p.doc, p.start, n, zlib.crc32(p.ids.astype("<u4", copy=False)), p.total, sequence, offset, window, step))
            offset += n

    def pack(self) -> None:
        """Place all waiting pieces but those that can't fill a window yet."""
        while self.lengths:
            longest = self.lengths.bit_length() - 1
            window = self._window(longest)
            pieces, gap = [self._take(longest)], window - longest
            while gap and self.lengths:
                fits = self.lengths & ((2 << gap) - 1)
                if fits:
                    pieces.append(self._take(fits.bit_length() - 1))
                else:
                    shortest = (self.lengths & -self.lengths).bit_length() - 1
                    piece, rest = self._take(shortest).cut(gap)
                    pieces.append(piece)
                    self._wait(rest)
                gap -= len(pieces[-1].ids)
            if gap:
                for piece in pieces:
                    self._wait(piece)
                return
            self._emit(pieces, window)

    def finish(self) -> None:
        """Place what is left: full windows from long to short, then one sequence to be padded."""
        self.pack()
        left = [p for n in sorted(self.waiting, reverse=True) for p in self.waiting[n]]
        self.waiting.clear()
        self.lengths = 0
        for window in reversed(self.windows):
            while sum(len(p.ids) for p in left) >= window:
                pieces, gap = [], window
                while gap:
                    piece, rest = left.pop(0).cut(gap)
                    pieces.append(piece)
                    gap -= len(piece.ids)
                    if len(rest.ids):
                        left.insert(0, rest)
                self._emit(pieces, window)
        if left:
            self._emit(left, self.longest)


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document, in its sequence, and the sequence's window and step.

    A document's ids are those of its text and an end mark; NULL and empty texts are the end mark alone.  Every id
    lies in exactly one piece; a repeated row is a document of its own.  Pieces fill a sequence from offset 0 without
    gaps.  A sequence shorter than its window, at most one per task, is to be padded to it.  An empty table gives an
    empty result.  ``tokenizer_dir`` defaults to the TOKENIZER_DIR of the executors.
    """
    if step_tokens % max(windows):
        raise ValueError("step_tokens must be a multiple of the longest window")

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir).encode
        end = np.array([END_OF_TEXT], np.uint32)
        packer = Packer(windows, step_tokens, TaskContext.get().partitionId() * _FIRST_OF_TASK)

        def placed() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return pd.DataFrame(rows, columns=names, dtype=object)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
                packer.add(None if pd.isna(doc) else int(doc), np.concatenate([encode(text or ""), end]))
            packer.pack()
            yield placed()
        packer.finish()
        yield placed()

    names = [column.split()[0] for column in PIECES.split(", ")]
    texts = docs.selectExpr(f"CAST(`{id_col}` AS long) AS doc_id", f"`{text_col}` AS text")
    return texts.mapInPandas(pack_task, PIECES)


def packed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(documents(spark, root))
