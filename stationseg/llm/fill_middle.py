"""Fill-in-the-middle texts: a part from the middle of a text moves to its end.

The ends of all tokens of a block of texts form one boundary set. Like a Roaring
bitmap, it keeps 65,536 positions to a container, as an array, a bitmap or runs,
whichever is smallest, beside the number of positions before each container. The
k-th boundary of a text is found by its container and a selection inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg.llm.arrow import byte_blocks, replace_last

#: What stands before the prefix, the suffix and the middle of a rearranged text.
MARKERS = ("<P>", "<S>", "<M>")
SPAN = 1 << 16
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class BoundarySet:
    """A set of positions with rank and select, in containers of 65,536 positions."""

    def __init__(self, positions: np.ndarray):
        """``positions`` are distinct and ascend."""
        cuts = np.searchsorted(positions, np.arange(0, positions[-1] + SPAN + 1 if len(positions) else 1, SPAN))
        self.before = cuts
        self.containers = [_container((positions[i:j] % SPAN).astype(np.uint16)) for i, j in zip(cuts, cuts[1:])]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members are at most each position."""
        return self._per_container(positions // SPAN, positions % SPAN, _local_rank, after=int(self.before[-1]))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members at the given places, counted from 1."""
        return self._per_container(np.searchsorted(self.before, ranks) - 1, ranks, _local_select)

    def _per_container(self, where: np.ndarray, values: np.ndarray, local, after: int = 0) -> np.ndarray:
        out = np.full(len(values), after, np.int64)
        for c in np.unique(where[where < len(self.containers)]).tolist():
            here = where == c
            if local is _local_rank:
                out[here] = self.before[c] + local(self.containers[c], values[here])
            else:
                out[here] = c * SPAN + local(self.containers[c], values[here] - self.before[c] - 1)
        return out


def _container(low: np.ndarray) -> tuple[str, np.ndarray]:
    """The smallest of the three forms: 2 bytes a member, 8 KiB, or 4 bytes a run."""
    starts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(low), SPAN // 8):
        return "runs", np.stack([low[starts], np.diff(np.r_[starts, len(low)]) - 1]).astype(np.uint16)
    if 2 * len(low) <= SPAN // 8:
        return "array", low
    bits = np.zeros(SPAN, bool)
    bits[low] = True
    return "bitmap", np.packbits(bits)


def _members(container: tuple[str, np.ndarray]) -> np.ndarray:
    """The members of an array or bitmap container."""
    kind, data = container
    return data.astype(np.int64) if kind == "array" else np.flatnonzero(np.unpackbits(data))


def _local_rank(container: tuple[str, np.ndarray], low: np.ndarray) -> np.ndarray:
    if container[0] != "runs":
        return np.searchsorted(_members(container), low, "right")
    start, more = container[1].astype(np.int64)
    before = np.cumsum(more + 1) - more - 1
    run = np.searchsorted(start, low, "right") - 1
    return np.where(run < 0, 0, before[run] + np.minimum(low - start[run], more[run]) + 1)


def _local_select(container: tuple[str, np.ndarray], place: np.ndarray) -> np.ndarray:
    if container[0] != "runs":
        return _members(container)[place]
    start, more = container[1].astype(np.int64)
    before = np.cumsum(more + 1) - more - 1
    run = np.searchsorted(before, place, "right") - 1
    return start[run] + place - before[run]


def token_ends(texts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of the tokens of texts that stand one after another and end at ``ends``.

    A token is a word with the white space before it, or the white space that ends a text.
    """
    space = _SPACE[texts]
    last = np.zeros(len(texts) + 1, bool)
    last[ends] = True
    return np.flatnonzero(np.r_[False, ~space[:-1] & space[1:], False][:len(texts) + 1] | last)[int(last[0]):]


def character_ends(texts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of the characters of UTF-8 texts."""
    return np.flatnonzero(np.r_[texts & 0xC0 != 0x80, True])[1:]


UNITS = {"tokens": token_ends, "characters": character_ends}


def _rearranged(batches: Iterator[pa.RecordBatch], units: str, rate: int, suffix_first: int, markers: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    head, tail, mid = markers
    for block, texts in byte_blocks(batches):
        ends = np.cumsum([len(t) for t in texts])
        joined = np.frombuffer(b"".join(texts), np.uint8)
        cuts = BoundarySet(UNITS[units](joined, ends))
        upto = np.r_[0, cuts.rank(ends)]
        first, n = upto[:-1], np.diff(upto)
        digests = block.columns[-2].to_pylist()
        h = np.array([[int(d[i:i + 8], 16) for i in (0, 8, 16, 24)] for d in digests], np.int64)
        plain = np.array([not t or any(m in t for m in markers) for t in texts]) | (h[:, 2] % 100 >= rate)
        places = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
        at = np.zeros_like(places)
        inner = ~plain[:, None] & (places > 0)
        at[inner] = cuts.select((places + first[:, None])[inner]) - np.broadcast_to((ends - [len(t) for t in texts])[:, None], at.shape)[inner]
        rows = []
        for text, is_plain, (i, j), spm in zip(texts, plain.tolist(), at.tolist(), (h[:, 3] % 100 < suffix_first).tolist()):
            if is_plain:
                rows.append(("plain", None, None, text))
                continue
            prefix, middle, suffix = text[:i], text[i:j], text[j:]
            moved = tail + suffix + head + prefix if spm else head + prefix + tail + suffix
            rows.append(("spm" if spm else "psm", _characters(prefix), _characters(middle), moved + mid + middle))
        form, before, inside, output = zip(*rows)
        out = pa.RecordBatch.from_arrays(block.columns[:-1], block.schema.names[:-1])
        yield replace_last(out, n=pa.array(n, pa.int64()), form=pa.array(form), prefix_chars=pa.array(before, pa.int64()),
                           middle_chars=pa.array(inside, pa.int64()), output_bytes=pa.array(output, pa.binary()))


_CONTINUE = bytes(range(0x80, 0xC0))


def _characters(text: bytes) -> int:
    return len(text.translate(None, _CONTINUE))


def rearrange(docs: DataFrame, keep: list[str], id: str = "doc_id", text: str = "text", units: str = "tokens", seed: int = 42,
              rate: int = 50, suffix_first: int = 80, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The ``keep`` columns, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``rate`` percent of the texts are cut at two of their boundaries, drawn from
    ``seed`` and the row's id; of these, ``suffix_first`` percent have the form spm and the
    others psm. The rest stay plain, as do empty texts and texts that hold a marker. A null
    text is empty, and a null id draws as an empty one. Rows map one to one: repeated rows
    give equal results. Other columns are not read; an empty table gives an empty one.
    """
    if any(c in {m[0] for m in markers} for m in markers for c in m[1:]) or len(set(markers)) < 3:
        raise ValueError("markers must differ and hold their first character only at the start")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(*keep, draw.alias("draw_digest"), F.col(text).cast("binary").alias("text_bytes"))
    schema = docs.select(*keep).schema
    for name, kind in (("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output_bytes", "binary")):
        schema = schema.add(name, kind)
    raw = tuple(m.encode() for m in markers)
    found = rows.mapInArrow(lambda it: _rearranged(it, units, rate, suffix_first, raw), schema)
    return found.withColumn("output_bytes", F.col("output_bytes").cast("string")).withColumnRenamed("output_bytes", "output")


def restored(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which ``rearrange`` made an output of the given form."""
    head, tail, mid = (F.lit(m) for m in markers)
    after = lambda marker: F.split_part(F.col(output), marker, F.lit(2))
    upto = lambda part, marker: F.split_part(part, marker, F.lit(1))
    spm = F.concat(upto(after(head), mid), after(mid), upto(after(tail), head))
    psm = F.concat(upto(after(head), tail), after(mid), upto(after(tail), mid))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "spm", spm).otherwise(psm)
