"""SentencePiece encoding by a relational lattice, and decoding.

The best split of a word into pieces has the highest sum of piece scores; among equal sums the
one whose last piece starts first wins, and so on backwards. The lattice of a word is a
relation: what follows each of its characters, joined to the piece table. A row holds the longest
piece that starts there; the beginnings of that piece are the other edges. The edges of many
words are folded together from left to right.

Texts are encoded in the tasks that read them, so nothing is shuffled. A task takes texts in
chunks of some megabytes: it lists the different words of a chunk, each one once, then the texts
with the numbers of their words. The lattice's steps (explode and broadcast joins) leave rows in
their task and order, so the paths of all words are known when their texts arrive.
The lattice repeats a word for each of its characters, so very long words are split by an
automaton with the same rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.pieces import Pieces, words_of
from haulmetrics.llm.token_counts import PieceCounter

CHUNK_BYTES = 32 << 20
PACKED_BYTES = 2 << 20
ROWS_FOLDED = 50_000
# Pieces of this many characters or more are looked up by their first ones.
STEM = 4
# Words of more characters have no lattice.
LONGEST_WORD = 1000


def piece_table(spark: SparkSession, pieces: Pieces, size: int) -> DataFrame:
    """Pieces of ``size`` characters: the piece's ``hash``, ``found`` and ``piece_id``."""
    some = [piece for piece in pieces.ids if len(piece) == size]
    rows = pa.table({"found": pa.array(some, pa.string()), "piece_id": pa.array([pieces.ids[x] for x in some], pa.int32())})
    return spark.createDataFrame(rows).select(F.xxhash64("found").alias("hash"), "found", "piece_id")


def stem_table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    """Pieces of at least ``STEM`` characters by their first ones: the stem's ``hash`` and ``longer``, the longest piece first."""
    longer = defaultdict(list)
    for piece in sorted(pieces.ids, key=len, reverse=True):
        if len(piece) >= STEM:
            longer[piece[:STEM]].append({"found": piece, "piece_id": pieces.ids[piece]})
    rows = pa.table({"stem": pa.array(longer, pa.string()),
                     "longer": pa.array(longer.values(), pa.list_(pa.struct({"found": pa.string(), "piece_id": pa.int32()})))})
    return spark.createDataFrame(rows).select(F.xxhash64("stem").alias("hash"), "longer")


def lattice(rows: DataFrame, pieces: Pieces) -> DataFrame:
    """Replaces every row that has a ``word`` by one for each of its characters, with ``start`` and ``symbol``.

    The symbol is the id of the longest piece that starts there, or -1 - c for a character c that
    starts none. Rows without a word stay.
    """
    kept = [c for c in rows.columns if c != "word"]
    starts = rows.select("*", F.explode_outer(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    found = starts.select(*kept, "start", F.substr("word", F.col("start") + 1, F.lit(pieces.longest)).alias("reach"))
    symbols = []
    # The tables are as large as the vocabulary, never as the corpus. Hashes are joined much faster than
    # strings; the strings are compared afterwards.
    for size in range(1, STEM):
        table = piece_table(rows.sparkSession, pieces, size).toDF(*(f"{c}{size}" for c in ("hash", "found", "piece_id")))
        part = F.substr("reach", F.lit(1), F.lit(size))
        found = found.join(F.broadcast(table), F.xxhash64(part) == F.col(f"hash{size}"), "left")
        symbols.insert(0, F.when(F.col(f"found{size}") == part, F.col(f"piece_id{size}")))
    stem = F.xxhash64(F.substr("reach", F.lit(1), F.lit(STEM)))
    found = found.join(F.broadcast(stem_table(rows.sparkSession, pieces)), stem == F.col("hash"), "left")
    longest = F.get(F.filter("longer", lambda x: F.startswith(F.col("reach"), x["found"])), F.lit(0))["piece_id"]
    return found.select(*kept, "start", F.coalesce(longest, *symbols, -1 - F.ascii("reach")).alias("symbol"))


def best_paths(word: np.ndarray, start: np.ndarray, end: np.ndarray, symbol: np.ndarray,
               scores: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each word, and the ids of all words, from their edges.

    Edges are sorted by word and start. The last of ``scores`` is that of a character without a
    piece, which becomes the pieces of its UTF-8 bytes.
    """
    borders = np.flatnonzero(np.diff(word, prepend=-1))
    lengths = np.maximum.reduceat(end, borders)
    # Every word has a node before each character and one at its end.
    origin = np.cumsum(lengths + 1) - lengths - 1
    shift = np.repeat(origin, np.diff(borders, append=len(word)))
    source, target = shift + start, shift + end
    gain = scores[np.maximum(symbol, -1)]
    best, back = np.zeros(origin[-1] + lengths[-1] + 1), np.zeros(origin[-1] + lengths[-1] + 1, np.int64)
    order = np.argsort(end.astype(np.uint16), kind="stable")
    for a, b in pairwise(np.cumsum(np.bincount(end))):
        edges = order[a:b]
        into, total = target[edges], best[source[edges]] + gain[edges]
        firsts = np.flatnonzero(np.diff(into, prepend=-1))
        top = np.maximum.reduceat(total, firsts)
        best[into[firsts]] = top
        # Of equal sums the first edge is written last, so it stays.
        equal = np.flatnonzero(total == np.repeat(top, np.diff(firsts, append=b - a)))[::-1]
        back[into[equal]] = edges[equal]
    words, at, steps = np.arange(len(origin)), origin + lengths, []
    while len(words):
        edge = back[at]
        steps.append((words, symbol[edge]))
        left = start[edge] > 0
        words, at = words[left], source[edge[left]]
    sizes = np.bincount(np.concatenate([w for w, _ in steps]))
    ends = np.cumsum(sizes)
    ids = np.empty(ends[-1], np.int32)
    for k, (words, symbols) in enumerate(steps, 1):
        ids[ends[words] - k] = symbols
    spelled = ids < 0
    if spelled.any():
        letters = [chr(-1 - x).encode() for x in ids[spelled].tolist()]
        n = np.ones(len(ids), np.int64)
        n[spelled] = [len(x) for x in letters]
        sizes = np.add.reduceat(n, ends - sizes)
        ids, spelled = np.repeat(ids, n), np.repeat(spelled, n)
        ids[spelled] = np.frombuffer(b"".join(letters), np.uint8).astype(np.int32) + first_byte
    return sizes, ids


class WordIds:
    """The ids of the words of one chunk, in their order, learned from the rows of their lattice."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.scores = np.full(len(pieces.spelled) + 1, pieces.unknown_score)
        self.scores[list(pieces.ids.values())] = list(pieces.scores.values())
        # Every beginning of a piece that is a piece itself is an edge too, and so is its first character.
        edges: list[list[tuple[int, int]]] = [[] for _ in self.scores]
        for piece, k in pieces.ids.items():
            edges[k] = [(n, pieces.ids.get(piece[:n], -1 - ord(piece[0]))) for n in range(1, len(piece) + 1)
                        if n == 1 or piece[:n] in pieces.ids]
        edges[-1] = [(1, 0)]
        self.n_edges = np.array([len(x) for x in edges])
        self.first_edge = np.cumsum(self.n_edges) - self.n_edges
        self.lengths, self.symbols = np.array([edge for some in edges for edge in some], np.int32).T.copy()
        self.clear()

    def clear(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.sizes, self.ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        self.starts = None

    def add_lattice(self, rows: pa.RecordBatch) -> None:
        if self.starts is not None:
            self.clear()
        self.waiting.append(np.stack([rows["start"].to_numpy(), rows["symbol"].to_numpy()]))
        self.n_waiting += len(rows)
        if self.n_waiting >= ROWS_FOLDED:
            self.fold(whole=False)

    def add_long(self, words: pa.Array) -> None:
        if self.starts is not None:
            self.clear()
        self.fold()
        counter = PieceCounter(self.pieces)
        for word in words:
            self.ids.append(np.array(counter.ids(word.as_py()), np.int32))
            self.sizes.append(np.array([len(self.ids[-1])]))

    def fold(self, whole: bool = True) -> None:
        """Finds the paths of all words that wait; of all but the last if more rows of it may come."""
        if not self.waiting:
            return
        rows = np.concatenate(self.waiting, axis=1)
        end = rows.shape[1] if whole else np.flatnonzero(rows[0] == 0)[-1]
        self.waiting, self.n_waiting = [rows[:, end:]] if end < rows.shape[1] else [], rows.shape[1] - end
        if end:
            start, longest = rows[:, :end]
            n = self.n_edges[np.maximum(longest, -1)]
            to = np.cumsum(n)
            edges = np.arange(to[-1]) + np.repeat(self.first_edge[np.maximum(longest, -1)] - to + n, n)
            word, start, longest = (np.repeat(x, n) for x in (np.cumsum(start == 0) - 1, start, longest))
            symbol = np.where(longest < 0, longest, self.symbols[edges])
            sizes, ids = best_paths(word, start, start + self.lengths[edges], symbol, self.scores, self.pieces.first_byte)
            self.sizes.append(sizes)
            self.ids.append(ids)

    def texts(self, places: pa.Array) -> pa.ListArray:
        """The ids of texts that are given as numbers of words, 4 bytes each."""
        if self.starts is None:
            self.fold()
            self.sizes, self.ids = np.concatenate(self.sizes), np.concatenate(self.ids)
            self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.frombuffer(b"".join(places.to_pylist()), np.int32)
        n = self.sizes[words]
        to = np.cumsum(n)
        ids = self.ids[np.arange(n.sum()) + np.repeat(self.starts[words] - to + n, n)]
        ends = np.cumsum(pc.binary_length(places).to_numpy() // 4)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], to])[np.concatenate([[0], ends])], pa.int32()), pa.array(ids))


def _packed(**columns: pa.Array) -> bytes:
    batch, out = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(x.nbytes for x in chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def encoded(docs: DataFrame, pieces: Pieces, *, id_col: str = "doc_id", text_col: str = "text",
            chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Columns ``doc_id``, ``text`` and ``ids`` (array of int) for every row of ``docs``.

    A null or empty text has no ids. Repeated rows and null ids are encoded like others; other
    columns are ignored; an empty table gives an empty result. Decoding the ids gives the text back,
    but for U+2581, the character that pieces write for a blank, which comes back as a blank.
    Larger chunks take more memory, smaller ones more time, as they share fewer words.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each chunk a row for each word, then its texts, packed; very long words are packed too."""
        for chunk in _chunks(batches, chunk_bytes):
            number: dict[str, int] = defaultdict()
            number.default_factory = number.__len__
            places = [pa.array([np.fromiter(map(number.__getitem__, words_of(text.as_py())), np.int32).tobytes()
                                for text in batch["text"]], pa.binary()) for batch in chunk]
            words = list(number)
            del number
            for k in range(0, len(words), 20_000):
                some = words[k:k + 20_000]
                yield pa.record_batch({
                    "packed": pa.array([_packed(long=pa.array([word])) if len(word) > LONGEST_WORD else None for word in some], pa.binary()),
                    "word": pa.array([word if len(word) <= LONGEST_WORD else None for word in some], pa.string())})
            for batch, numbers in zip(chunk, places):
                step = max(1, len(batch) * PACKED_BYTES // max(1, batch.nbytes))
                for k in range(0, len(batch), step):
                    rows = batch[k:k + step]
                    packed = _packed(doc_id=rows["doc_id"], text=rows["text"], places=numbers[k:k + step])
                    yield pa.record_batch({"packed": pa.array([packed], pa.binary()), "word": pa.nulls(1, pa.string())})

    def with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(pieces)
        for batch in batches:
            done = 0
            for k in [*np.flatnonzero(batch["packed"].is_valid().to_numpy(zero_copy_only=False)).tolist(), len(batch)]:
                if k > done:
                    known.add_lattice(batch[done:k])
                if k < len(batch):
                    rows = pa.ipc.open_stream(batch["packed"][k].as_buffer()).read_next_batch()
                    if "long" in rows.schema.names:
                        known.add_long(rows["long"])
                    else:
                        yield pa.record_batch({"doc_id": rows["doc_id"], "text": rows["text"], "ids": known.texts(rows["places"])})
                done = k + 1

    rows = texts.mapInArrow(with_words, "packed binary, word string")
    return lattice(rows, pieces).mapInArrow(with_ids, f"doc_id {kind}, text string, ids array<int>")


def decoded(pieces: Pieces, ids: Column) -> Column:
    """The text that ids stand for; null for null. Bytes that are no UTF-8 become U+FFFD."""
    spelled = b"".join(pieces.spelled)
    sizes = np.array([len(x) for x in pieces.spelled])
    starts = np.cumsum(sizes) - sizes

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        letters = np.frombuffer(spelled, np.uint8)
        return pa.concat_arrays([pa.array([], pa.string()), *(some(letters, rows[k:k + 500]) for k in range(0, len(rows), 500))])

    def some(letters: np.ndarray, rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            if not row.is_valid:
                out.append(None)
                continue
            row = row.values.to_numpy(zero_copy_only=False).astype(np.int64)
            n = sizes[row]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text = letters[np.repeat(starts[row], n) + within].tobytes()
            out.append(text.decode(errors="replace")[1:])
        return pa.array(out, pa.string())

    return texts(ids)
