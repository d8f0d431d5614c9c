"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over bytes: for contexts of 0 to ``ORDER``
bytes, how often each byte followed. A byte unseen in a context costs an escape
and is coded in the next shorter one (escape method C); after training the
statistics stay frozen. Contexts start anew at each word, so the exact code
length of a text is the sum over its words. The language with the shortest code wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stationseg.llm.arrow import replace_last, text_blocks
from stationseg.llm.links import stored

ORDER = 4  # longest context, in bytes
UNKNOWN = "und"
#: Words whose code lengths a task keeps; a full cache starts anew.
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 20_000
_LETTER = regex.compile(r"\p{L}")


def _contexts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams, depths and word starts of the words, each between two spaces.

    Row k of grams holds, for each coded byte, that byte and the k before it as
    one number; depth is the longest context that stays inside the word.
    """
    raw = [b" " + w.lower().encode("utf-8", "replace") + b" " for w in words]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(first, lengths)
    grams = np.zeros((ORDER + 1, len(data)), np.int64)
    grams[0] = data
    for k in range(1, ORDER + 1):
        grams[k, k:] = grams[k - 1, k:] | data[:-k] << 8 * k
    coded = place > 0
    return grams[:, coded], np.minimum(place[coded], ORDER), first - np.arange(len(raw))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Model:
    """Frozen context trees of all languages, as sorted arrays per context length."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)  # context and byte, seen in any language
    bits: list[np.ndarray] = field(default_factory=list)  # cost of the byte, by gram and language
    contexts: list[np.ndarray] = field(default_factory=list)
    escapes: list[np.ndarray] = field(default_factory=list)  # cost of an unseen byte's escape

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Exact code length of each word in each language."""
        grams, depth, starts = _contexts(words)
        total = np.zeros((grams.shape[1], len(self.languages)), np.float32)
        open_ = np.arange(grams.shape[1])
        for k in range(ORDER, -1, -1):
            ready = depth[open_] >= k
            here = open_[ready]
            at, hit = _find(self.grams[k], grams[k, here])
            total[here[hit]] += self.bits[k][at[hit]]
            missed = here[~hit]
            at, known = _find(self.contexts[k], grams[k, missed] >> 8)
            total[missed[known]] += self.escapes[k][at[known]]
            open_ = np.concatenate([open_[~ready], missed])
        total[open_] += 8.0  # a byte that no language has seen
        return np.add.reduceat(total, starts)


def fit(samples: dict[str, list[str]]) -> Model:
    """Context trees from sample texts of each language."""
    model = Model(sorted(samples))
    if not samples:
        return model
    seen = []
    for language in model.languages:
        words = Counter(w for text in samples[language] for w in text.split()) or Counter([""])
        grams, depth, starts = _contexts(list(words))
        times = np.repeat(np.fromiter(words.values(), np.float64), np.diff([*starts, grams.shape[1]]))
        seen.append((grams, depth, times))
    for k in range(ORDER + 1):
        counts = []
        for grams, depth, times in seen:
            keys, at = np.unique(grams[k, depth >= k], return_inverse=True)
            counts.append((keys, np.bincount(at, times[depth >= k], len(keys))))
        grams = np.unique(np.concatenate([keys for keys, _ in counts]))
        contexts = np.unique(grams >> 8)
        if k:
            at, _ = _find(model.grams[k - 1], grams & ((1 << 8 * k) - 1))
            bits = model.bits[k - 1][at].copy()
        else:
            bits = np.full((len(grams), len(seen)), 8.0, np.float32)
        escapes = np.zeros((len(contexts), len(seen)), np.float32)
        for i, (keys, n) in enumerate(counts):
            context = np.searchsorted(contexts, keys >> 8)
            total, kinds = np.bincount(context, n, len(contexts)), np.bincount(context, minlength=len(contexts))
            there = kinds > 0
            escapes[there, i] = -np.log2(kinds[there] / (total + kinds)[there])
            bits[:, i] += escapes[np.searchsorted(contexts, grams >> 8), i]
            bits[np.searchsorted(grams, keys), i] = -np.log2(n / (total + kinds)[context])
        model.grams.append(grams)
        model.bits.append(bits)
        model.contexts.append(contexts)
        model.escapes.append(escapes)
    return model


def train(docs: DataFrame, use: Column | None = None, docs_per_language: int = 300, longest: int = 100_000) -> Model:
    """Fit a model on a bounded sample: up to ``docs_per_language`` labelled rows of
    each ``lang``, chosen by a hash of ``doc_id`` among the rows that ``use`` admits.

    Rows with a null text or lang are not drawn. Of a text, up to ``longest`` characters
    are learned. Without any such row the model knows no language.
    """
    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = (rows.where(use) if use is not None else rows).select("doc_id", "lang", F.left("text", F.lit(longest)).alias("text"))
    # Of a large language only about twice the rows wanted are ranked, so it never meets in one task.
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) + 0.5) / float(1 << 53)
    counts = stored(rows.groupBy("lang").agg(F.count("*").alias("n")))
    few = rows.select("doc_id", "lang", draw.alias("draw")).join(counts, "lang").where(F.col("draw") * F.col("n") <= 2 * docs_per_language + 50)
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = few.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= docs_per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").collect() if r.doc_id is not None]
    samples: dict[str, list[str]] = {}
    for r in rows.where(F.col("doc_id").isin(ids)).select("lang", "text").toLocalIterator():
        samples.setdefault(r.lang, []).append(r.text)
    return fit(samples)


def _predict_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    place: dict[str, int] = {}
    bits = np.zeros((0, len(model.languages)), np.float32)
    for block, texts in text_blocks(batches):
        rows = [t.split() if _LETTER.search(t) else [] for t in texts]
        if not model.languages:
            rows = [[] for _ in texts]
        new = [w for w in set().union(*rows) if w not in place]
        if len(place) + len(new) > CACHED_WORDS:
            place, bits = {}, bits[:0]
            new = list(set().union(*rows))
        place.update(zip(new, range(len(place), len(place) + len(new))))
        bits = np.concatenate([bits, *(model.word_bits(new[i:i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE))])
        names, scores = [], []
        for words in rows:
            if not words:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            code = bits[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
            best = int(code.argmin())
            names.append(model.languages[best])
            scores.append(float(1.0 / np.exp2(np.maximum(code[best] - code, -1000.0)).sum()))
        yield replace_last(block, lang_pred=pa.array(names, pa.string()), lang_score=pa.array(scores, pa.float64()))


def predict(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with ``lang_pred`` and ``lang_score``.

    The score is the language's share of probability among all learned ones.
    A text that is null or has no letters is ``und`` with score 0, and so is every
    text if the model knows no language. An empty table gives an empty one. Rows map one
    to one, repeated ones too; only ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col(text).cast("binary").alias("text_bytes"))
    schema = docs.select(*keep).schema.add("lang_pred", StringType()).add("lang_score", DoubleType())
    return rows.mapInArrow(lambda it: _predict_batches(it, shared.value), schema)
