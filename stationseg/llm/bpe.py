"""Byte-level BPE encoding and decoding with DuckDB recursive queries in each task.

A text is cut by a split pattern. In a task, the distinct matches that are not
single tokens become (word, position, token) rows. A recursive query joins
neighbouring tokens with the merge table and contracts each word's leftmost
pair of least rank until no pair merges. Decoding joins token rows with the
vocabulary and puts each document's bytes together in an ordered aggregation.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import pickle
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from stationseg.llm.arrow import int_lists, list_blocks, replace_last, text_blocks

#: Split pattern of the public byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Several Python workers share an executor, so each keeps little at a time.
#: Bytes of text encoded at a time.
ENCODED_BYTES = 1 << 20
#: Encodings kept by a Python worker; a full cache starts anew.
CACHED_CHUNKS = 300_000
#: Distinct words encoded by one recursive query.
WORDS_PER_QUERY = 10_000
#: Token rows that one decoding query puts in order.
TOKENS_PER_QUERY = 250_000
#: The query repeats a word's rows for every contraction, so its cost grows with
#: the square of the length; longer words are contracted over a heap instead.
QUERY_WORD_BYTES = 256

#: Contract the leftmost pair of least rank of every word until none merges.
#: Rows stay in (w, pos) order, so neighbours need no sort.
CONTRACT_SQL = """
WITH RECURSIVE steps(step, w, pos, tok) AS (
  SELECT 0, w, pos, tok FROM start_rows
  UNION ALL
  (WITH near AS MATERIALIZED (
     SELECT step, w, pos, tok,
            CASE WHEN lead(w) OVER () = w THEN lead(tok) OVER () END AS after,
            CASE WHEN lag(w) OVER () = w THEN lag(pos) OVER () END AS before
     FROM steps),
   best AS (
     SELECT w, min((merged::BIGINT << 32) | pos) AS best
     FROM near JOIN merges ON tok = a AND after = b GROUP BY w)
   SELECT step + 1, w, pos,
          CASE WHEN pos = (best & 4294967295) THEN (best >> 32)::INTEGER ELSE tok END
   FROM near JOIN best USING (w)
   WHERE before IS DISTINCT FROM (best & 4294967295))
)
SELECT w, tok
FROM steps JOIN (SELECT w, max(step) AS step FROM steps GROUP BY w) USING (w, step)
ORDER BY w, pos
"""

#: Sorting all rows once costs less than sorting those of each document in its aggregate.
#: One thread adds them up in the order in which they come.
DECODE_SQL = """
SELECT doc, string_agg(piece, '') AS body
FROM (SELECT doc, piece FROM token_rows JOIN vocabulary USING (tok) ORDER BY pos)
GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Database:
    """An in-memory database of one Python worker, which never writes to its disk."""

    def __init__(self):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": ""})

    def table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")


class Encoder(Database):
    """Encodes texts by one rank table; lives as long as the Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes | None] = {}
        # The query relies on joins that keep the order of their left side.
        self.db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        pairs = np.array(
            [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks],
            np.int32,
        ).reshape(-1, 3)
        self.table("merges", a=pairs[:, 0], b=pairs[:, 1], merged=pairs[:, 2])

    def _by_query(self, words: list[bytes]) -> list[bytes]:
        """Packed tokens of each word, from the recursive query."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(lengths) - lengths
        self.db.register("start_rows", pa.table({
            "w": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": (np.arange(lengths.sum()) - np.repeat(first, lengths)).astype(np.int32),
            "tok": self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)],
        }))
        found = self.db.sql(CONTRACT_SQL).to_arrow_table()
        self.db.unregister("start_rows")
        tokens = found["tok"].to_numpy().astype(np.int32).tobytes()
        ends = np.cumsum(np.bincount(found["w"].to_numpy(), minlength=len(words))) * 4
        return [tokens[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _by_heap(self, word: bytes) -> bytes:
        """The same contraction for one long word, with the pairs in a heap."""
        n, ranks = len(word), self.ranks
        end, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n

        def pair(i: int) -> tuple[int, int, int] | None:
            j = end[i]
            rank = ranks.get(word[i:end[j]]) if j < n else None
            return None if rank is None else (rank, i, end[j])

        heap = [p for i in range(n) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i] if alive[i] else n
            if j >= n or end[j] != stop:
                continue  # one of the pair's tokens has changed since
            alive[j], end[i] = False, stop
            if stop < n:
                before[stop] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(heap, p)
        return np.array([ranks[word[i:end[i]]] for i in range(n) if alive[i]], np.int32).tobytes()

    def _learn_words(self, words: set[str]) -> None:
        todo, raw = [], []
        for w in words:
            b = w.encode("utf-8", "replace")
            if b in self.ranks:
                self.words[w] = np.int32(self.ranks[b]).tobytes()
            elif len(b) > QUERY_WORD_BYTES:
                self.words[w] = self._by_heap(b)
            else:
                todo.append(w)
                raw.append(b)
        for i in range(0, len(todo), WORDS_PER_QUERY):
            self.words.update(zip(todo[i:i + WORDS_PER_QUERY], self._by_query(raw[i:i + WORDS_PER_QUERY])))

    def _learn_chunks(self, chunks: set[str]) -> None:
        """Encode what stands between two single spaces, with the space before it.

        Such a chunk is cut alone as it is cut inside its text, unless it is
        empty or begins or ends with white space; that is marked by None.
        """
        plain = [c for c in chunks if c and not c[0].isspace() and not c[-1].isspace()]
        self.chunks.update(dict.fromkeys(chunks))
        words = self.split("".join([" " + c for c in plain]))
        self._learn_words(set(words))
        ends = np.cumsum([len(self.words[w]) for w in words])
        # Only the first word of a chunk begins with a space.
        starts = np.flatnonzero([w[0] == " " for w in words])
        bounds = [0, *ends[starts[1:] - 1].tolist(), int(ends[-1])] if words else [0]
        tokens = b"".join([self.words[w] for w in words])
        self.chunks.update(zip(plain, [tokens[i:j] for i, j in zip(bounds, bounds[1:])]))
        self.words.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed int32 tokens of each text."""
        rows = [t.split(" ") for t in texts]
        unseen = {c for c in set().union(*(r[1:] for r in rows)) if c not in self.chunks}
        if len(self.chunks) + len(unseen) > CACHED_CHUNKS:
            self.chunks.clear()
            unseen = set().union(*(r[1:] for r in rows))
        self._learn_chunks(unseen)
        plans: list[tuple[list[str], bytes]] = []  # words still to be encoded, and the tokens after them
        for text, (head, *rest) in zip(texts, rows):
            found = list(map(self.chunks.__getitem__, rest))
            if None in found or rest and (not head or head[-1].isspace()):
                plans.append((self.split(text), b""))
            else:
                plans.append((self.split(head), b"".join(found)))
        self._learn_words({w for words, _ in plans for w in words})
        packed = [b"".join([self.words[w] for w in words]) + tail for words, tail in plans]
        self.words.clear()
        return packed


class Decoder(Database):
    """Turns tokens back into bytes; lives as long as the Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.known = np.zeros(max(ranks.values()) + 2, bool)  # the last stands for ids out of range
        self.known[list(ranks.values())] = True
        # One character per byte, so that tokens that end inside a character stay apart.
        self.table("vocabulary", tok=np.array(list(ranks.values()), np.int32), piece=[t.decode("latin-1") for t in ranks])

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Bytes of each row's tokens; ``offsets`` bound the rows."""
        lengths = np.diff(offsets)
        if len(tokens) and not self.known[np.clip(tokens, -1, len(self.known) - 1)].all():
            raise ValueError("a token id is not in the vocabulary")
        self.db.register("token_rows", pa.table({
            "doc": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            "pos": np.arange(len(tokens), dtype=np.int32),
            "tok": tokens,
        }))
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        self.db.unregister("token_rows")
        out = [b""] * len(lengths)
        for doc, body in zip(found["doc"].to_pylist(), found["body"].to_pylist()):
            out[doc] = body.encode("latin-1")
        return out


_CODERS: dict[tuple, Encoder | Decoder] = {}


def _worker_coder(make: type[Encoder] | type[Decoder], ranks: Broadcast, *options: str) -> Encoder | Decoder:
    """The worker's encoder or decoder, made once for a rank table and kept between tasks."""
    content = ranks.value
    key = (make, hashlib.sha256(content).hexdigest(), *options)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = make(pickle.loads(content), *options)
    return _CODERS[key]


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks: Broadcast, pattern: str) -> Iterator[pa.RecordBatch]:
    encoder = _worker_coder(Encoder, ranks, pattern)
    for block, texts in text_blocks(batches, ENCODED_BYTES):
        yield replace_last(block, tokens=int_lists(encoder.encode(texts)))


def _decode_batches(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    decoder = _worker_coder(Decoder, ranks)
    for block in list_blocks(batches, TOKENS_PER_QUERY):
        lists = block.columns[-1]
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        bodies = decoder.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)]))
        yield replace_last(block, body=pa.array(bodies, pa.binary()))


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The ``keep`` columns of each row and ``tokens``, the ids of its whole text.

    A null text has no tokens. Special tokens have no special meaning in a text.
    Rows map one to one, repeated ones too; other columns are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))
    rows = docs.select(*keep, F.col(text).cast("binary").alias("text_bytes"))
    schema = docs.select(*keep).schema.add("tokens", ArrayType(IntegerType()))
    return rows.mapInArrow(lambda it: _encode_batches(it, table, pattern), schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str], tokens: str = "tokens") -> DataFrame:
    """The ``keep`` columns of each row and ``body``, the bytes that its tokens stand for.

    No tokens, or null, give no bytes; an id outside the vocabulary is an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))
    rows = encoded.select(*keep, F.col(tokens).alias("token_ids"))
    schema = encoded.select(*keep).schema.add("body", BinaryType())
    return rows.mapInArrow(lambda it: _decode_batches(it, table), schema)
