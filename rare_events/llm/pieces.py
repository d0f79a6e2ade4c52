"""SentencePiece encoding and decoding of whole corpora by a batched Viterbi search.

The hashes of all substrings are looked up among the sorted hashes of the
vocabulary, length by length, and a place is given up once no piece begins like
it.  The hits make a lattice.  All words then advance together, one character at
a time: every piece that ends there is weighed and the best one stores its
backpointer.  Words of equal length finish together.

The model files hold byte-pair vocabularies, whose encoding is not the one of
highest total score.  It is the one path through the lattice on which no two
neighbours would have merged across their border.  A piece therefore only counts
if it can follow the best last piece of the prefix before it, which leaves one
candidate per position, and the result equals the library's.

Defined results: null and empty texts have no pieces and decode to the empty
string; characters outside the vocabulary become byte pieces; the character U+2581, which
the model uses for a space, is read as one.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.llm.merging import NEVER, PairRanks, merge_all
from rare_events.workers import ship_package

CACHED_WORDS = 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and a leading space."""

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(self.size)]
        control = [model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        byte_ids = set(self.bytes.tolist())
        ids = {p: i for i, p in enumerate(self.pieces) if not control[i] and i not in byte_ids}
        self.longest = max(map(len, ids))
        self.foreign = re.compile("([^" + re.escape("".join(sorted({c for p in ids for c in p}))) + "])")
        scores = np.array([model.get_score(i) for i in range(self.size)])
        #: When a piece comes into being; single characters are there from the start.
        self.born = np.full(self.size, -1, np.int64)
        many = np.array([i for p, i in ids.items() if len(p) > 1])
        self.born[many] = np.unique(-scores[many], return_inverse=True)[1]
        splits = np.array([(ids[p[:k]], ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids])
        self.pairs = PairRanks(splits[:, 0], splits[:, 1], self.born[splits[:, 2]], splits[:, 2], self.size)
        #: The last two parts that each piece is merged from.
        names = [p for p in ids if len(p) > 1]
        parts, counts = merge_all(np.array([ids[c] for p in names for c in p]), np.array([len(p) for p in names]), self.pairs, least=2)
        first = np.cumsum(counts) - counts
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        whole = np.array([ids[p] for p in names])
        self.left[whole], self.right[whole] = parts[first], parts[first + 1]
        self.reached = np.ones(self.size, bool)
        self.reached[whole] = counts == 2
        self.tables = []
        for n in range(1, self.longest + 1):
            # every beginning of a piece, with the piece it is, if any
            begins = {p[:n]: ids.get(p[:n], -1) for p in ids if len(p) >= n}
            codes = np.frombuffer("".join(begins).encode("utf-32-le"), np.uint32).reshape(-1, n)
            keys = np.zeros(len(codes), np.uint64)
            for column in codes.T:
                keys = keys * _BASE + column + np.uint64(1)
            found = np.array(list(begins.values()), np.int64)
            found[found >= 0] = np.where(self.reached[found[found >= 0]], found[found >= 0], -1)
            order = np.argsort(keys)
            self.tables.append((keys[order], found[order]))
        self.known: dict[str, int] = {}
        self._reset()
        spoken = [b"" if control[i] else p.encode() for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.bytes):
            spoken[i] = bytes([b])
        self.spoken = np.frombuffer(b"".join(spoken), np.uint8)
        self.spoken_length = np.array([len(s) for s in spoken])
        self.spoken_start = np.cumsum(self.spoken_length) - self.spoken_length

    def _reset(self) -> None:
        self.known.clear()
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two neighbouring pieces stay as they are when they are encoded together.

        Undoes the merges of both sides from the last one back.  The pair of
        symbols at the border must never merge before one of them is taken up
        by its own side; of equal ranks the left one goes first.
        """
        result = np.ones(len(left), bool)
        index, until = np.arange(len(left)), np.full(len(left), NEVER)
        while len(index):
            crossing = self.pairs.find(left, right)[0] < until
            result[index[crossing]] = False
            a, b = self.born[left], self.born[right]
            more = ~crossing & (np.maximum(a, b) >= 0)
            index, left, right, a, b = index[more], left[more], right[more], a[more], b[more]
            undo_left = a > b
            until = np.where(undo_left, a, b + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return result

    def lattice(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece found in a row of characters; ``room`` is how far each start may reach."""
        at, keys, hits = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for n, (table, ids) in enumerate(self.tables, 1):
            fits = room[at] >= n
            at, keys = at[fits], keys[fits]
            keys = keys * _BASE + codes[at + n - 1] + np.uint64(1)
            spot = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            begun = table[spot] == keys
            at, keys, piece = at[begun], keys[begun], ids[spot[begun]]
            whole = piece >= 0
            hits.append((at[whole], np.full(whole.sum(), n), piece[whole]))
        return tuple(map(np.concatenate, zip(*hits)))

    def viterbi(self, group: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words, one after another, and each word's count."""
        lengths = np.array([len(w) for w in group])
        ends = np.cumsum(lengths)
        first = np.repeat(ends - lengths, lengths)
        codes = np.frombuffer("".join(group).encode("utf-32-le"), np.uint32).astype(np.uint64)
        start, size, piece = self.lattice(codes, np.repeat(ends, lengths) - np.arange(len(codes)))
        end = start + size - 1
        depth = end - first[start]
        order = np.lexsort((size, depth))
        start, size, piece, end, depth = start[order], size[order], piece[order], end[order], depth[order]
        last, back = np.full(len(codes), -1, np.int64), np.zeros(len(codes), np.int64)
        bounds = np.searchsorted(depth, np.arange(lengths.max() + 1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            from_start = start[low:high] == first[start[low:high]]
            before = np.where(from_start, -1, last[start[low:high] - 1])
            fits = from_start.copy()
            inner = np.flatnonzero(before >= 0)
            fits[inner] = self.apart(before[inner], piece[low:high][inner])
            # longer pieces come later and so win their end position
            last[end[low:high][fits]], back[end[low:high][fits]] = piece[low:high][fits], size[low:high][fits]
        taken = np.zeros(len(codes), bool)
        at, begin = ends - 1, ends - lengths
        while len(at):
            taken[at] = True
            at = at - back[at]
            on = at >= begin
            at, begin = at[on], begin[on]
        return last[taken], np.add.reduceat(taken, ends - lengths, dtype=np.int64)

    def learn(self, new: list[str]) -> None:
        """Encode words not seen before and remember their pieces."""
        odd = [w for w in new if self.foreign.search(w)]
        split = {w: [p for p in self.foreign.split(w) if p] for w in odd}
        parts = {p for ps in split.values() for p in ps}
        inside = [w for w in {*new, *parts} if w not in split and not self.foreign.fullmatch(w)]
        ids, counts = self.viterbi(inside) if inside else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        stops = np.cumsum(counts)
        coded = {w: ids[stops[i] - counts[i] : stops[i]] for i, w in enumerate(inside) if w in parts} if parts else {}
        odd_ids = [np.concatenate([coded[p] if p in coded else self.bytes[list(p.encode())] for p in split[w]]) for w in odd]
        ids = np.concatenate([ids, *odd_ids])
        stops = np.concatenate([[0], np.cumsum(np.concatenate([counts, [len(x) for x in odd_ids]]))]).astype(np.int64)
        self.known.update(zip(inside + odd, range(len(self.starts) - 1, len(self.starts) - 1 + len(stops))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + stops[1:]])
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and each text's count."""
        split = [_WORDS(" " + t.replace("▁", " ")) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self._reset()
        new = set().union(*split).difference(self.known) if split else set()
        if new:
            self.learn(list(new))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ids = self.flat[_ranges(self.starts[numbers], sizes)]
        return ids, words.segment_sums(sizes, np.concatenate([[0], np.cumsum([len(ws) for ws in split], dtype=np.int64)]))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of piece ids; the space that encoding put in front goes."""
        sizes = self.spoken_length[ids]
        data = self.spoken[_ranges(self.spoken_start[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(words.segment_sums(sizes, np.concatenate([[0], np.cumsum(counts)])))])
        keep = np.ones(len(data), bool)
        first = ends[:-1][counts > 0]
        keep[first[data[first] == 32]] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[ends]
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep].tobytes()))


_WORDS = re.compile(r" *[^ ]+| +$").findall


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + size - 1`` of every range, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


_LOADED: dict[str, PieceModel] = {}


def _model(name: str, definition) -> PieceModel:
    if name not in _LOADED:
        _LOADED[name] = PieceModel(definition.value)
    return _LOADED[name]


def _read(docs: DataFrame, path: str):
    ship_package(docs.sparkSession)
    with open(path, "rb") as file:
        return os.path.basename(path), docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_pieces, pieces, restored``, by the model file at ``model`` on the driver.

    ``pieces`` holds the piece ids; ``restored`` tells whether decoding them gives
    exactly the text again.
    """
    name, definition = _read(docs, model)

    def run(batches):
        pieces = _model(name, definition)
        for part in words.slices(batches, "text"):
            texts = pc.fill_null(part.column("text"), "")
            ids, counts = pieces.encode(texts.to_pylist())
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            restored = pc.equal(pieces.decode(ids, counts), texts.cast(pa.large_string()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts.astype(np.int64)), lists, restored], ["doc_id", "n_pieces", "pieces", "restored"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """One row per row ``doc_id, pieces``: ``doc_id, text``."""
    name, definition = _read(encoded, model)

    def run(batches):
        pieces = _model(name, definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = pc.fill_null(part.column("pieces"), pa.scalar([], part.column("pieces").type))
                counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = pieces.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts.cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")
