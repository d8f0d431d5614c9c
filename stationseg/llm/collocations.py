"""Phrases whose words stand together far more often than their parts.

Each block of texts gives sorted windows of up to four words, from which count
transducers are built: acyclic automata that read a phrase word by word and carry on
every arc how many windows pass it. They are cut by ranges of the phrases' prefixes,
and the parts of each range are united, which sums their weights. Phrases are then
composed with the transducers that hold their parts, to look up how often those occur.

Most words, word pairs and triples are rare. A first pass counts them in a fixed number
of buckets; a window ends before a word, pair or triple whose whole bucket is rare, as no
phrase across it can be frequent. This leaves work out, but no frequent phrase.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationseg.llm.arrow import byte_blocks
from stationseg.llm.links import stored

LONGEST = 4
#: Buckets of the first pass: 2 to this power for words and pairs, and as many for triples, which makes a filter of 16 MiB.
BUCKET_BITS = 26
PART_BITS = 20
#: Words of the corpus for each range of prefixes.
RANGE_WORDS = 4_000_000
#: Bytes of text counted together; more of them repeat fewer phrases between shards.
SHARD_BYTES = 8 << 20
#: Bytes of one text that are split into words at a time.
SEGMENT_BYTES = 4 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# A to Z in lower case, tabs as spaces, and all that ends a piece as a full stop.
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FOLD = _FOLD.translate(bytes(0x20 if c == 9 else 0x2E if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256)))


def _joined(head: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Code of a phrase from those of all words but the last, and of the last."""
    x = (head ^ (head >> np.uint64(31))) * _A + word
    x = (x ^ (x >> np.uint64(29))) * _B
    return x ^ (x >> np.uint64(32))


class Coder:
    """Turns the texts of a language into 64-bit word codes, with 0 between pieces."""

    def __init__(self):
        self.known: dict[str, dict[bytes, int]] = {}

    def __call__(self, lang: str, texts: list[bytes]) -> np.ndarray:
        known = self.known.setdefault(lang, {b".": 0})
        if len(known) > 1_000_000:
            known = self.known[lang] = {b".": 0}
        codes = []
        for part in _segments(b".".join(texts).translate(_FOLD)):
            words = part.replace(b".", b" . ").split()
            for w in [w for w in set(words) if w not in known]:
                known[w] = xxhash.xxh3_64_intdigest(lang.encode() + b"\0" + w) or 1
            codes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        return np.concatenate([np.zeros(1, np.uint64), *codes, np.zeros(LONGEST, np.uint64)])


def _segments(text: bytes) -> Iterator[bytes]:
    """The text in parts that end between two pieces."""
    start = 0
    while len(text) - start > SEGMENT_BYTES:
        cut = text.rfind(b".", start, start + SEGMENT_BYTES)
        cut = text.find(b".", start + SEGMENT_BYTES) if cut < 0 else cut
        if cut < 0:
            break
        yield text[start:cut + 1]
        start = cut + 1
    yield text[start:]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for block, texts in byte_blocks(batches, SHARD_BYTES):
        groups: dict[str, list[bytes]] = {}
        for lang, text in zip(block.column(0).to_pylist(), texts):
            groups.setdefault(lang, []).append(text)
        yield from groups.items()


def _bucket(codes: np.ndarray, kind: int = 0) -> np.ndarray:
    """The buckets of words and pairs (kind 0), or of triples (1), which have their own."""
    return (codes * _B >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (kind << BUCKET_BITS)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts, up to 255, of the words, pairs and triples in each bucket, by parts of the buckets.

    Part -1 has the number of words of each language.
    """
    coder, counts, words = Coder(), np.zeros(2 << BUCKET_BITS, np.uint8), Counter()
    for lang, texts in _by_language(batches):
        x = coder(lang, texts)
        pair = (x[1:] != 0) & (x[:-1] != 0)
        words[lang] += int((x != 0).sum())
        code = _joined(x[:-1], x[1:])
        triple = pair[:-1] & pair[1:]
        for codes, kind in ((np.concatenate([x[x != 0], code[pair]]), 0), (_joined(code[:-1][triple], x[2:][triple]), 1)):
            buckets, times = np.unique(_bucket(codes, kind), return_counts=True)
            counts[buckets] = np.minimum(counts[buckets] + times, 255)
    parts = [(p, _pack_part(part), None, 0) for p, part in enumerate(counts.reshape(-1, 1 << PART_BITS)) if part.any()]
    parts += [(-1, None, lang, n) for lang, n in words.items()]
    if parts:
        types = (pa.int32(), pa.binary(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)], ["part", "counts", "lang", "n"])


def _pack_part(counts: np.ndarray) -> bytes:
    """The used buckets of a part as gaps, whose high bytes stand together, and their counts; compressed after their number."""
    used = np.flatnonzero(counts)
    gaps = np.diff(used, prepend=0).astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return np.uint32(len(used)).tobytes() + pa.compress(gaps.tobytes() + counts[used].tobytes(), "zstd", asbytes=True)


def _unpack_part(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The used buckets of a part and their counts."""
    n = int(np.frombuffer(packed, np.uint32, 1)[0])
    planes = np.frombuffer(pa.decompress(packed[4:], 5 * n, "zstd"), np.uint8).reshape(5, n)
    return np.cumsum(np.ascontiguousarray(planes[:4].T).view(np.uint32).ravel(), dtype=np.int64), planes[4]


def _frequent_buckets(table: pa.Table, least: int) -> pa.Table:
    """One bit for each bucket of a part: whether at least ``least`` words, pairs or triples fell into it."""
    total = np.zeros(1 << PART_BITS, np.int64)
    for packed in table["counts"].to_pylist():
        used, counts = _unpack_part(packed)
        total[used] += counts
    return pa.table({"part": table["part"].slice(0, 1), "bits": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})


class Transducer:
    """Reads phrases word by word; each arc carries how many windows pass it.

    Arcs are kept by depth, in order of their state and then of their word.
    """

    def __init__(self, words: list[np.ndarray], states: list[np.ndarray], weights: list[np.ndarray]):
        self.words, self.states, self.weights = words, states, weights

    @classmethod
    def build(cls, windows: np.ndarray, counts: np.ndarray) -> Transducer:
        """From one row for each window, 0 after its last word. Equal windows are added up."""
        order = np.lexsort(windows.T[::-1])
        windows, counts = windows[order], counts[order]
        words, states, weights = [], [], []
        new = np.arange(len(windows)) == 0
        state = np.zeros(len(windows), np.int64)
        for column in windows.T:
            new = new | np.r_[False, column[1:] != column[:-1]][:len(column)]
            starts = np.flatnonzero(new)
            real = column[starts] != 0
            words.append(column[starts][real])
            states.append(state[starts][real])
            weights.append(np.add.reduceat(counts, starts)[real] if len(starts) else counts)
            state = np.cumsum(new & (column != 0)) - 1
        return cls(words, states, weights)

    @classmethod
    def union(cls, parts: list[Transducer]) -> Transducer:
        """One transducer with the sums of the parts' weights."""
        windows, counts = zip(*(p.windows() for p in parts))
        return cls.build(np.concatenate(windows), np.concatenate(counts))

    def paths(self, depth: int) -> np.ndarray:
        """The words that lead to each arc of a depth, one row each."""
        at, columns = np.arange(len(self.words[depth])), []
        for words, states in zip(self.words[depth::-1], self.states[depth::-1]):
            columns.append(words[at])
            at = states[at]
        return np.stack(columns[::-1], axis=1)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The windows and their counts: what passes an arc and no arc after it."""
        rows, counts = [], []
        for d, weights in enumerate(self.weights):
            last = weights.copy()
            if d + 1 < len(self.weights):
                np.subtract.at(last, self.states[d + 1], self.weights[d + 1])
            rows.append(np.pad(self.paths(d)[last > 0], ((0, 0), (0, len(self.weights) - d - 1))))
            counts.append(last[last > 0])
        return np.concatenate(rows), np.concatenate(counts)

    def compose(self, phrases: np.ndarray) -> np.ndarray:
        """The weight with which each phrase (a row, 0 after its last word) is read; 0 if it is not."""
        weight, at = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        live = np.ones(len(phrases), bool)
        for column, words, states, weights in zip(phrases.T, self.words, self.states, self.weights):
            live &= column != 0
            names = np.unique(words)
            arcs = states * len(names) + np.searchsorted(names, words)
            name = np.searchsorted(names, column)
            known = live & (name < len(names))
            known[known] = names[name[known]] == column[known]
            wanted = at * len(names) + name
            place = np.searchsorted(arcs, wanted)
            known &= place < len(arcs)
            known[known] = arcs[place[known]] == wanted[known]
            weight[live] = 0
            weight[known] = weights[place[known]]
            at[known] = place[known]
            live = known
        return weight

    def dumps(self) -> bytes:
        small = lambda arrays: [a.astype(np.min_scalar_type(int(a.max()) if len(a) else 0)) for a in arrays]
        return pickle.dumps((self.words, small([np.diff(s, prepend=0) for s in self.states]), small(self.weights)))

    @classmethod
    def loads(cls, data: bytes) -> Transducer:
        words, steps, weights = pickle.loads(data)
        return cls(words, [np.cumsum(s.astype(np.int64)) for s in steps], [w.astype(np.int64) for w in weights])


def _place(phrases: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words decide a phrase's range (three at most), and the range of their code."""
    code = phrases[:, 0].copy()
    for i in (1, 2):
        more = phrases[:, i] != 0
        code[more] = _joined(code[more], phrases[more, i])
    head = np.minimum((phrases != 0).sum(axis=1), 3)
    return head, ((code * _A >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


#: The phrases of two or more words inside a longer phrase, whose codes take 8 bytes a word.
INNER_PHRASES = """
explode(flatten(transform(sequence(2, int(length(phrase) / 8) - 1), size ->
  transform(sequence(0, int(length(phrase) / 8) - size), at -> substring(phrase, at * 8 + 1, size * 8)))))
"""
_SHARD = "head int, range int, data binary"
_COUNTED = "head int, range int, phrase binary, a long, lang string, word string"


def _shards(batches: Iterator[pa.RecordBatch], bits: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Each block's transducers by prefix range, and the spelling of its frequent words (head 0)."""
    coder, told = Coder(), set()

    def frequent(codes: np.ndarray, kind: int = 0) -> np.ndarray:
        bucket = _bucket(codes, kind)
        return bits[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1 == 1

    for lang, texts in _by_language(batches):
        x = coder(lang, texts)
        rows = []
        good = (x != 0) & frequent(x)
        at = np.flatnonzero(good[:-1] & good[1:])
        pair = np.zeros(len(x), bool)
        code = _joined(x[at], x[at + 1])
        pair[at] = frequent(code)
        code = code[pair[at]]
        at = at[pair[at]]
        single, times = np.unique(x[good], return_counts=True)
        found = [(np.pad(single[:, None], ((0, 0), (0, LONGEST - 1))), times)]
        _, one, times = np.unique(code, return_index=True, return_counts=True)
        found.append((np.stack([x[at[one]], x[at[one] + 1], *[np.zeros(len(one), np.uint64)] * 2], axis=1), times))
        three = pair[at + 1]
        at, code = at[three], _joined(code[three], x[at[three] + 2])
        often = frequent(code, 1)
        at, code = at[often], code[often]
        triple = np.zeros(len(x), bool)
        triple[at] = True
        fourth = np.where(triple[at + 1], x[at + 3], np.uint64(0))
        _, one, times = np.unique(_joined(code, fourth), return_index=True, return_counts=True)
        found.append((np.stack([x[at[one]], x[at[one] + 1], x[at[one] + 2], fourth[one]], axis=1), times))
        for windows, times in found:
            if len(windows):
                head, where = _place(windows, ranges)
                for r in np.unique(where).tolist():
                    here = where == r
                    rows.append((int(head[0]), r, Transducer.build(windows[here], times[here]).dumps()))
        fresh = set(single.tolist()) - told
        told |= fresh
        spelled: dict[int, list] = {}
        for w, c in coder.known[lang].items():
            if c in fresh:
                spelled.setdefault(c % ranges, []).append((c, w))
        rows += [(0, r, pickle.dumps((lang, words))) for r, words in spelled.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], ["head", "range", "data"])


def _phrase_bytes(phrases: np.ndarray) -> list[bytes]:
    """The codes of each phrase, 8 bytes a word."""
    lengths = ((phrases != 0).sum(axis=1) * 8).tolist()
    return [row[:n] for row, n in zip(map(np.ndarray.tobytes, phrases), lengths)]


def _phrase_rows(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(8 * LONGEST, b"\0") for p in packed), np.uint64).reshape(-1, LONGEST)


def _united(table: pa.Table, least: int) -> pa.Table:
    """The phrases of one range with at least ``least`` occurrences, or (head 0) the words of their codes."""
    head = table["head"][0].as_py()
    if head == 0:
        spelled = {c: (lang, w) for lang, words in map(pickle.loads, table["data"].to_pylist()) for c, w in words}
        codes = [c.to_bytes(8, "little") for c in spelled]
        return _counted(table, codes, [0] * len(codes), [lang for lang, _ in spelled.values()], [w.decode("utf-8", "replace") for _, w in spelled.values()])
    whole = Transducer.union([Transducer.loads(d) for d in table["data"].to_pylist()])
    phrases, counts = [], []
    # Shorter prefixes also stand in other ranges; their own transducers count them.
    for depth in range(head - 1, LONGEST if head == 3 else head):
        often = whole.weights[depth] >= least
        phrases += _phrase_bytes(np.pad(whole.paths(depth)[often], ((0, 0), (0, LONGEST - depth - 1))))
        counts.append(whole.weights[depth][often])
    return _counted(table, phrases, np.concatenate(counts), [None] * len(phrases), [None] * len(phrases))


def _counted(group: pa.Table, phrases: list[bytes], a, lang: list, word: list) -> pa.Table:
    place = {c: pa.array(group[c].to_pylist()[:1] * len(phrases), pa.int32()) for c in ("head", "range")}
    return pa.table(place | {"phrase": pa.array(phrases, pa.binary()), "a": pa.array(a, pa.int64()), "lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.string())})


def _parts(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """The two parts of each phrase at each cut, with the ranges that hold them."""
    for batch in batches:
        rows = [(p, k, side, part) for p in batch.column(0).to_pylist() for k in range(1, len(p) // 8) for side, part in ((0, p[:8 * k]), (1, p[8 * k:]))]
        if rows:
            phrase, cut, side, part = zip(*rows)
            head, where = _place(_phrase_rows(list(part)), ranges)
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase, pa.binary()), pa.array(cut, pa.int32()), pa.array(side, pa.int32()), pa.array(part, pa.binary()), pa.array(head, pa.int32()), pa.array(where, pa.int32())],
                ["phrase", "cut", "side", "part", "head", "range"])


def _looked_up(wanted: pa.Table, counted: pa.Table) -> pa.Table:
    """Parts of phrases composed with the transducer of their range."""
    if not wanted.num_rows:
        return pa.table({"part": pa.array([], pa.binary()), "times": pa.array([], pa.int64())})
    known = Transducer.build(_phrase_rows(counted["phrase"].to_pylist()), counted["a"].to_numpy())
    return pa.table({"part": wanted["part"], "times": pa.array(known.compose(_phrase_rows(wanted["part"].to_pylist())), pa.int64())})


def mine(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's best phrases.

    A phrase has two to four words of one piece and occurs ``a`` >= ``least`` times. Its
    score is the least of 2,000,000 * a / (l + r) over all cuts into two parts that occur
    l and r times. Phrases inside a longer one with ``covered`` percent of their
    occurrences are left out. ``n`` counts the language's words. A null text is empty, a
    null language is ``und``; repeated rows count each time. Only the two named columns are
    read, and a table without frequent phrases gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.where(F.length(text) > 0).select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text_bytes"))
    buckets = stored(rows.mapInArrow(_bucket_counts, "part int, counts binary, lang string, n long"))
    ranges = (buckets.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS + 1
    often = buckets.where("part >= 0").select("part", "counts").groupBy("part").applyInArrow(lambda t: _frequent_buckets(t, least), "part int, bits binary")
    bits = np.zeros(2 << BUCKET_BITS - 3, np.uint8)  # of a fixed size, whatever the table's
    for r in often.collect():
        bits[r.part << PART_BITS - 3:r.part + 1 << PART_BITS - 3] = np.frombuffer(r.bits, np.uint8)
    filter_bits = context.broadcast(bits)

    shards = rows.mapInArrow(lambda it: _shards(it, filter_bits.value, ranges), _SHARD)
    found = stored(shards.groupBy("head", "range").applyInArrow(lambda t: _united(t, least), _COUNTED))
    counts = found.where("head > 0").select("head", "range", "phrase", "a")

    longer = counts.where(F.length("phrase") > 8)
    parts = stored(longer.select("phrase").mapInArrow(lambda it: _parts(it, ranges), "phrase binary, cut int, side int, part binary, head int, range int"))
    wanted = parts.select("head", "range", "part").distinct()
    # No part has as many words as the longest phrases, which would add to the weight of their prefixes.
    shorter = counts.where(F.length("phrase") < 8 * LONGEST)
    times = wanted.groupBy("head", "range").cogroup(shorter.groupBy("head", "range")).applyInArrow(_looked_up, "part binary, times long")
    cuts = parts.join(times, "part").groupBy("phrase", "cut").agg(F.max(F.when(F.col("side") == 0, F.col("times"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("times"))).alias("r"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    # The quotient of exact decimals, so that large counts do not overflow.
    scored = longer.select("phrase", "a").join(cuts, "phrase").withColumn("score", F.expr("CAST(a AS decimal(20,0)) * 2000000 div (CAST(l AS decimal(20,0)) + r)"))
    best = scored.groupBy("phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    around = longer.where(F.length("phrase") > 16).select(F.expr(INNER_PHRASES).alias("phrase"), F.col("a").alias("longer_a"))
    around = around.groupBy("phrase").agg(F.max("longer_a").alias("longer_a"))
    alone = best.join(around, "phrase", "left").where(F.coalesce(wide("longer_a") * 100 < wide("a") * covered, F.lit(True)))

    names = found.where("head = 0").select(F.col("phrase").alias("code"), "lang", "word")
    spelled = alone.select("phrase", F.posexplode(F.expr("transform(sequence(0, int(length(phrase) / 8) - 1), i -> substring(phrase, i * 8 + 1, 8))")).alias("at", "code"))
    spelled = spelled.join(names, "code").groupBy("phrase").agg(F.max("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    sizes = buckets.where("part = -1").groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = alone.join(spelled, "phrase").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "best.l", "best.r", "best.score").join(sizes, "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
