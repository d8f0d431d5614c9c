"""Language-model scores from subword lattices.

A word's letters span a lattice of vocabulary pieces. Unigram scores of the pieces
weight all its segmentations, and a forward recursion in log space adds them up. The
scores are learned from all training tokens: passes over their distinct words spread
each word's count over its segmentations, and the pieces' sums give the next scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationseg.llm.arrow import byte_blocks
from stationseg.llm.links import stored

MARK = "▁"
#: Distinct words that a counting task holds before it sends their counts on.
HELD_WORDS = 400_000
#: Words with at least this share of all tokens are scored in every task; there are
#: at most 1 / COMMON_SHARE of them, whatever the corpus. The rest are joined.
COMMON_SHARE = 1e-5
#: Passes that learn the pieces' scores.
PASSES = 2
#: Positions of a word whose pieces are held at a time, and characters of words of one length.
PART, HELD_CHARACTERS = 4096, 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15
#: Log probability of a character that a vocabulary without byte pieces cannot spell.
NO_SPELLING = -20.0
#: Score of an arc that no piece fills; finite, since infinities slow the exponentials.
RULED_OUT = -1e30
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return text.translate(_LOWER).split()


def _readable(words: pa.Array) -> list[str]:
    """Words as text; bytes that are not UTF-8 become U+FFFD."""
    return [w.decode("utf-8", "replace") for w in words.to_pylist()]


class Lattice:
    """Probabilities of words from the scores of vocabulary pieces.

    A word is spelt by pieces in every way there is; a character without a piece of its
    own is spelt by the byte pieces ``<0x00>`` to ``<0xFF>``. The word's first piece
    holds the mark that opens it, so a text is its words' pieces and one end.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray):
        """``scores``: natural log probability of each piece."""
        self.scores = scores
        place = {p: i for i, p in enumerate(pieces)}
        self.bytes = [place.get(f"<0x{b:02X}>", -1) for b in range(256)]
        plain = np.array(sorted(set(range(len(pieces))) - set(self.bytes)), np.int32)
        self.longest = max(len(pieces[i]) for i in plain)
        hashes = np.array([self._hash(pieces[i]) for i in plain], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], plain[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * HASH_BASE + ord(c) + 1) % (1 << 64)
        return value

    def _spelling(self, character: int) -> list[int]:
        return [self.bytes[b] for b in chr(character).encode() if self.bytes[b] >= 0]

    def _arcs(self, codes: np.ndarray, prefix: np.ndarray, first: int, last: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and score of the piece that ends at each position and has each length; -1 if there is none."""
        places = np.full((last - first, longest, codes.shape[1]), -1, np.int32)
        scores = np.full(places.shape, RULED_OUT)
        for length in range(1, longest + 1):
            low = max(first + 1, length)
            if low > last:
                break
            hashes = prefix[low:last + 1] - prefix[low - length:last + 1 - length] * np.uint64(pow(HASH_BASE, length, 1 << 64))
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            wanted = hashes.ravel()[at]
            found = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            right = self.hashes[found] == wanted
            position, word = np.divmod(at[right], codes.shape[1])
            piece = self.places[found[right]]
            places[position + low - first - 1, length - 1, word] = piece
            scores[position + low - first - 1, length - 1, word] = self.scores[piece]
        lone = places[:, 0] < 0
        if lone.any():
            characters, which = np.unique(codes[first:last][lone], return_inverse=True)
            scores[:, 0][lone] = np.array([self.scores[s].sum() if (s := self._spelling(c)) else NO_SPELLING for c in characters.tolist()])[which]
        return places, scores

    def _walk(self, codes: np.ndarray, times: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
        """Log probabilities of words of one length; adds expected piece counts to ``counts`` if given."""
        n, many = codes.shape
        prefix = np.zeros((n + 1, many), np.uint64)
        for i in range(n):
            prefix[i + 1] = prefix[i] * np.uint64(HASH_BASE) + codes[i] + np.uint64(1)
        k = min(self.longest, n)
        forward = np.full((k + n, many), RULED_OUT)  # position p stands in row k - 1 + p
        forward[k - 1] = 0
        for first in range(0, n, PART):
            places, scores = self._arcs(codes, prefix, first, min(n, first + PART), k)
            for end in range(first, min(n, first + PART)):
                fit = min(k, end + 1)
                ways = forward[end + k - fit:end + k][::-1] + scores[end - first, :fit]
                top = ways.max(axis=0)
                forward[k + end] = top + np.log(np.exp(ways - top).sum(axis=0))
        if counts is not None:
            # Each position hands its mass back over the arcs that lead to it, by their shares.
            mass, used = np.zeros_like(forward), np.zeros_like(scores)
            mass[-1] = times
            for end in reversed(range(n)):
                fit = min(k, end + 1)
                ways = forward[end + k - fit:end + k][::-1] + scores[end, :fit] - forward[k + end]
                used[end, :fit] = np.exp(ways) * mass[k + end]
                mass[end + k - fit:end + k][::-1] += used[end, :fit]
            held = np.flatnonzero(places.ravel() >= 0)
            counts += np.bincount(places.ravel()[held], used.ravel()[held], len(counts))
            lone = places[:, 0] < 0
            characters, which = np.unique(codes[lone], return_inverse=True)
            for character, n_times in zip(characters.tolist(), np.bincount(which, used[:, 0][lone], len(characters)).tolist()):
                for piece in self._spelling(character):
                    counts[piece] += n_times
        return forward[-1]

    def _by_length(self, texts: list[str], times: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(lengths, kind="stable")
        out = np.zeros(len(texts))
        start = 0
        while start < len(order):
            n = int(lengths[order[start]])
            stop = min(int(np.searchsorted(lengths[order], n, "right")), start + max(1, HELD_CHARACTERS // n))
            rows = order[start:stop]
            codes = np.frombuffer("".join([texts[i] for i in rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), n).T.copy()
            out[rows] = self._walk(codes, None if times is None else times[rows], counts)
            start = stop
        return out

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural log of the summed probability of all segmentations of each word."""
        return self._by_length([MARK + w for w in words])

    def expected_counts(self, words: list[str], times: list[int]) -> np.ndarray:
        """How often each piece is used if every word occurs ``times`` and its segmentations share them.

        Here words of over ``PART`` characters are read in parts, to bound the memory.
        """
        counts = np.zeros(len(self.scores))
        parts = [((MARK + w)[i:i + PART], n) for w, n in zip(words, times) for i in range(0, len(w) + 1, PART)]
        self._by_length([p for p, _ in parts], np.array([n for _, n in parts], float), counts)
        return counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of a task's words; a word outside the training texts counts 0."""
    seen: Counter[bytes] = Counter()
    others: set[bytes] = set()

    def flush() -> pa.RecordBatch:
        new = [w for w in others if w not in seen]
        out = pa.RecordBatch.from_arrays([pa.array([*seen, *new], pa.binary()), pa.array([*seen.values(), *[0] * len(new)], pa.int64())], ["word", "n"])
        seen.clear()
        others.clear()
        return out

    for block, texts in byte_blocks(batches):
        for text, held_out in zip(texts, block.column("held_out").to_pylist()):
            (others if held_out else seen).update(words_of(text))
        if len(seen) + len(others) > HELD_WORDS:
            yield flush()
    yield flush()


def read_pieces(model: bytes) -> tuple[list[str], np.ndarray]:
    """The pieces that can spell words, and their ids in the vocabulary."""
    library = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(library.vocab_size()) if not library.is_control(i) and not library.is_unknown(i)]
    return [library.id_to_piece(i) for i in ids], np.array(ids)


def _count_pieces(batches: Iterator[pa.RecordBatch], model: bytes, lattice: Lattice | None) -> Iterator[pa.RecordBatch]:
    """Uses of each piece in a task's words: in the vocabulary's own segmentation, or spread over the lattice's."""
    library = SentencePieceProcessor(model_proto=model)
    ids = read_pieces(model)[1]
    total = np.zeros(len(ids))
    for batch in batches:
        words, times = _readable(batch.column("word")), batch.column("n").to_pylist()
        if lattice is None:
            cut = library.encode(words, num_threads=1)
            used = np.fromiter(chain.from_iterable(cut), np.int64)
            total += np.bincount(used, np.repeat(np.array(times, float), [len(c) for c in cut]), library.vocab_size())[ids]
        else:
            total += lattice.expected_counts(words, times)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["piece", "n"])


def learn_scores(words: DataFrame, model: bytes, texts: int, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Natural log probabilities of the pieces and of a text's end.

    ``words`` holds each training ``word`` with its count ``n``. The vocabulary's own
    segmentation gives the first scores; each pass then counts pieces by all segmentations.
    """
    pieces = read_pieces(model)[0]
    lattice = words.sparkSession.sparkContext.broadcast(None)
    for left in range(passes, -1, -1):
        # At most one count for each piece of the vocabulary comes back from a task, and one in all.
        found = words.mapInArrow(lambda it: _count_pieces(it, model, lattice.value), "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        counts = np.full(len(pieces), 0.1)
        for r in found:
            counts[r.piece] += r.n
        total = counts.sum() + texts + 1
        scores = np.log(counts / total)
        if left:
            lattice = words.sparkSession.sparkContext.broadcast(Lattice(pieces, scores))
    return scores, math.log((texts + 1) / total)


def _score_words(batches: Iterator[pa.RecordBatch], lattice: Lattice) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = lattice.log_probabilities(_readable(batch.column("word"))) / math.log(10)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "lm"])


def _score_texts(batches: Iterator[pa.RecordBatch], common: dict[bytes, tuple[float, float]]) -> Iterator[pa.RecordBatch]:
    """Sums over a text's common words, and the words that remain to be joined."""
    row = TaskContext.get().partitionId() << 33
    place = dict(zip(common, range(len(common))))
    base, lm = np.array([*common.values(), (0.0, 0.0)]).T  # the last stands for all other words
    for block, texts in byte_blocks(batches):
        rows = [words_of(t) for t in texts]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        words = list(chain.from_iterable(rows))
        at = np.fromiter(map(place.get, words, repeat(len(place))), np.int64, len(words))
        owner = np.repeat(np.arange(len(rows)), lengths)
        other = np.flatnonzero(at == len(place))
        left = np.bincount(owner[other], minlength=len(rows))
        rest = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(left)], pa.int32()), pa.array([words[i] for i in other.tolist()], pa.binary()))
        sums = [lengths, lengths - left, *(np.bincount(owner, cost[at], len(rows)).astype(float) for cost in (base, lm))]  # without words, bincount gives integers
        columns = [pa.array(range(row, row + len(texts)), pa.int64()), *map(pa.array, sums), rest]
        row += len(texts)
        yield pa.RecordBatch.from_arrays([*block.columns[:-1], *columns], [*block.schema.names[:-1], "row", "words", "known", "base", "lm", "rest"])


def score(docs: DataFrame, held_out: Column, vocabulary_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with its scores under a model of the rows that are not ``held_out``.

    Tokens are a text's words and one end; a null text has only the end. Adds
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word unigrams with add-one smoothing) and ``score``, both as log10
    of the text's probability. Rows map one to one, repeated ones too.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as f:
        model = f.read()
    rows = docs.select(*keep, F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text_bytes"))
    counted = rows.select("held_out", "text_bytes").mapInArrow(_count_words, "word binary, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")))
    texts = rows.where(~F.col("held_out")).count()
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = tokens + texts, kinds + (texts > 0)

    scores, end = learn_scores(words.where("n > 0"), model, texts)
    lattice = spark.sparkContext.broadcast(Lattice(read_pieces(model)[0], scores))
    base = F.log10((F.col("n") + 1) / float(tokens + kinds + 1)).alias("base")
    known = stored(words.mapInArrow(lambda it: _score_words(it, lattice.value), "word binary, n long, lm double").select("word", "n", base, "lm"))
    common = {bytes(r.word): (r.base, r.lm) for r in known.where(F.col("n") >= max(1.0, COMMON_SHARE * tokens)).collect()}
    common = spark.sparkContext.broadcast(common)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("text_bytes").schema)
    scored = stored(rows.mapInArrow(lambda it: _score_texts(it, common.value), f"{fields}, row long, words long, known long, base double, lm double, rest array<binary>"))
    rest = scored.select("row", F.explode("rest").alias("word")).join(known, "word").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more"), F.sum("base").alias("more_base"), F.sum("lm").alias("more_lm"))
    end_base = math.log10((texts + 1) / (tokens + kinds + 1))
    or_0 = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rest").join(rest, "row", "left").select(
        *keep, "held_out", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + or_0("more") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + or_0("more_base") + end_base).alias("base_score"), (F.col("lm") + or_0("more_lm") + end / math.log(10)).alias("score"),
    )
