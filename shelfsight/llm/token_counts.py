"""Token counts of whole texts; huge texts are encoded in overlapping chunks.

A text longer than ``chunk`` characters is encoded piece by piece. Neighbouring chunks overlap,
and their tokens are spliced at a position in the overlap where both encodings begin a token
and which no vocabulary piece can ever span, because no piece holds the two characters around
it side by side. Merges never cross such a position, so the spliced tokens are those of the
whole text. Without such a position the overlap is doubled; when it reaches the last splice,
the chunk itself grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textblocks import slices

SPACE_MARK = "▁"


class ChunkedCounter:
    """Counts the tokens that a sentencepiece model gives for a text, without added tokens."""

    def __init__(self, model: bytes, chunk: int = 1 << 15, overlap: int = 128):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(self.model.get_piece_size()))
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def count(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(t) <= self.chunk else self.count_long(t) for t in texts]

    def _begins(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of a part of the text begin, counted in characters of the whole text."""
        part = text[start:end].encode()
        at = np.array([p.begin for p in self.model.encode(part, return_type="proto").pieces], np.int64)
        leads = np.frombuffer(part, np.uint8) & 0xC0 != 0x80
        return np.concatenate([[0], np.cumsum(leads)])[at] + start

    def _splice(self, text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
        common = np.intersect1d(left, right)
        common = common[(common > start) & (common < end)]
        return next((int(p) for p in common if text[p - 1:p + 1] not in self.joined), None)

    def count_long(self, text: str) -> int:
        total, counted, start, end = 0, 0, 0, self.chunk
        begins = self._begins(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while end - overlap > counted:
                after = self._begins(text, end - overlap, end - overlap + self.chunk + overlap)
                if splice := self._splice(text, begins, after, end - overlap, end):
                    break
                overlap *= 2
            else:
                end += end - start
                begins = self._begins(text, start, end)
                continue
            total += int(np.count_nonzero((begins >= counted) & (begins < splice)))
            counted, begins, start, end = splice, after, end - overlap, end + self.chunk
        return total + int(np.count_nonzero(begins >= counted))


def count_tokens(docs: DataFrame, model_path: str, *, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", chunk: int = 1 << 15) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    A null text counts as empty and has no tokens. ``over_limit`` tells whether a document has
    more than ``limit`` tokens. Other columns of ``docs`` are ignored; repeated rows are counted
    each on its own; an empty table gives no rows.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model, chunk)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"),
                                   pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    return (rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
