"""SentencePiece encoding and decoding in one pass over text of any length.

The encoder is a Viterbi search over piece boundaries.  A piece may follow
another one only where the model's own merges would keep the two apart, which
leaves exactly the model's segmentation.  The search looks back no further than
the longest piece.  As soon as all paths that are still open go through one
boundary, the ids before it are final and are given out, so memory does not
grow with the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

# Pieces of text whose ids a Python worker remembers, and their longest.
REMEMBERED = 1 << 20
SHORT = 48


class PieceModel(dict):
    """Ids (little-endian 32-bit numbers) of the stretches between boundaries that no piece crosses."""

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(model.get_piece_size())]
        self.text = [model.id_to_piece(i) for i in range(len(special))]
        self.ids = {p: i for i, p in enumerate(self.text) if not special[i]}
        self.rank = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.longest = max(map(len, self.ids))
        self.apart = lru_cache(1 << 20)(self._apart)
        joined = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        # Marks that no piece has right after a letter or digit also begin a stretch.
        marks = "".join(re.escape(c) for c in "\n\t.,;:!?()\"" if not any(j[1] == c and j[0].isalnum() for j in joined))
        if any(j[1] == SPACE and j[0] != SPACE for j in joined):
            self.stretches = re.compile(r"(?s).+")
        else:
            self.stretches = re.compile(rf"{SPACE}*\w+(?=[{marks}{SPACE}]|\Z)|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _merged(self, text: str) -> list[str]:
        """``text`` by the model's merges: always the best-ranked pair, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.rank.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _apart(self, a: str, b: str) -> bool:
        return self._merged(a + b) == [a, b]

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of a stream of characters, each given out once no later character can change it."""
        window, first = "", 0  # characters not given out yet, and the boundary before them
        last: dict[int, tuple[int, str]] = {0: (0, "")}  # boundary: the one before it, and the piece between
        at, ids, apart, longest = 0, self.ids, self.apart, self.longest
        for char in characters:
            window += char
            at += 1
            for start in range(max(first, at - longest), at):
                piece = window[start - first :]
                if piece in ids:
                    if start in last:
                        before = last[start][1]
                        if not before or before not in ids or apart(before, piece):
                            last[at] = start, piece
                            break
                elif start == at - 1:
                    last[at] = start, piece
            if at - first >= 4 * self.longest:
                common = self._common(last, at)
                if common > first:
                    yield from self._path(last, first, common)
                    kept = last[common][1]
                    window, first = window[common - first :], common
                    last = {k: v for k, v in last.items() if k > common} | {common: (common, kept)}
        yield from self._path(last, first, at)

    def _common(self, last: dict[int, tuple[int, str]], at: int) -> int:
        """The last boundary that every path still open goes through."""
        open_ends = {k for k in range(at - self.longest + 1, at + 1) if k in last}
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(last[end][0])
        return open_ends.pop()

    def _path(self, last: dict[int, tuple[int, str]], first: int, at: int) -> Iterator[int]:
        pieces = []
        while at > first:
            at, piece = last[at]
            pieces.append(piece)
        for piece in reversed(pieces):
            if piece in self.ids:
                yield self.ids[piece]
            else:
                yield from (self.bytes[b] for b in piece.encode())

    def __missing__(self, stretch: str) -> bytes:
        ids = array("I", self.stream(stretch)).tobytes()
        if len(stretch) <= SHORT and len(self) < REMEMBERED:
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, with the space that the model puts before it; none for an empty text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.stretches.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``."""
        parts, of, raw = [], self.text, self.byte_of
        for i in ids:
            parts.append(bytes([raw[i]]) if i in raw else of[i].encode())
        return b"".join(parts).decode("utf-8", "replace").replace(SPACE, " ")[1:]


_MODELS: dict[str, PieceModel] = {}


def _model(path: str) -> PieceModel:
    """The worker's model, kept between tasks."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every text by the SentencePiece model file ``model``.

    ``model`` must be a byte-pair model with byte fallback and no text
    normalisation.  A null text has null ids, an empty one none.  Other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 128):
                part = batch.slice(k, 128)
                ids = [None if t is None else pieces.encode(t) for t in part.column(1).to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(i or b"") // 4 for i in ids])]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(i or b"" for i in ids), np.int32))
                none = pa.array([i is None for i in ids], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat, mask=none)], ["doc", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"doc {kind}, ids array<int>").withColumnRenamed("doc", doc_id)


def decode_pieces(encoded: DataFrame, model: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` of every row of ids; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 128):
                part = batch.slice(k, 128)
                texts = [None if v is None else pieces.decode(v) for v in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc", "text"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    return encoded.select(doc_id, ids).mapInArrow(decode, f"doc {kind}, text string").withColumnRenamed("doc", doc_id)
