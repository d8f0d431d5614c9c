"""Quality rules as a short-circuit cascade.

A text passes when no rule rejects it, so the rules may run in any order and stop at
the first rejection. Each Python worker times every rule on a sample of its texts and
then runs them by rejections per second of work, the most first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from stationseg.llm.arrow import byte_blocks, replace_last

#: Texts of a worker on which every rule is tried and timed.
SAMPLE_TEXTS = 200
WINDOW = 5
_SPACES_AND_CONTINUED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Text:
    """A text and its figures, each worked out when a rule first asks for it."""

    def __init__(self, body: bytes):
        self.body = body

    @cached_property
    def words(self) -> list[bytes]:
        return self.body.split()  # at ASCII white space only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.body.translate(None, _SPACES_AND_CONTINUED))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.body) - len(self.body.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.body.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of five words that the text holds more than once."""
        count = self.n_words - WINDOW + 1
        if count < 2:
            return 0
        codes = np.fromiter(map(hash, self.words), np.int64, self.n_words).astype(np.uint64)
        windows = np.zeros(count, np.uint64)
        for i in range(WINDOW):
            windows = (windows ^ (windows >> np.uint64(29))) * _MIX_A + codes[i:i + count] * _MIX_B
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            return 0
        steps = np.zeros(self.n_words + 1, np.int64)
        repeated = np.union1d(order[1:][same], order[:-1][same])
        steps[repeated] += 1
        steps[repeated + WINDOW] -= 1
        return int((np.cumsum(steps) > 0).sum())

    @cached_property
    def top_word_share(self) -> float:
        """Share of the most frequent word."""
        return max(Counter(self.words).values()) / self.n_words if self.words else 0.0

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among the letters A to Z."""
        capitals = len(self.body) - len(self.body.translate(None, bytes(range(65, 91))))
        small = len(self.body) - len(self.body.translate(None, bytes(range(97, 123))))
        return capitals / max(1, capitals + small)


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[Text], bool]


#: Texts that are too short, or that repeat their own passages.
BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 10),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("one_word", lambda t: t.n_words >= 50 and t.top_word_share > 0.3),
    Rule("capitals", lambda t: t.n_words >= 10 and t.upper_share > 0.5),
)
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Cascade:
    """Rules in the order that a sample of texts suggests."""

    def __init__(self, rules: tuple[Rule, ...], figures: tuple[str, ...]):
        self.rules, self.figures = list(rules), figures
        self.seen = 0
        self.rejected, self.seconds = Counter(), Counter()

    def passes(self, text: Text) -> bool:
        """Whether no rule rejects the text, whose reported figures are already known."""
        if self.seen >= SAMPLE_TEXTS:
            return not any(rule.rejects(text) for rule in self.rules)
        self.seen += 1
        known = {name: getattr(text, name) for name in self.figures}
        good = True
        for rule in self.rules:
            alone = Text(text.body)  # so that no rule works with what another one left
            alone.__dict__.update(known)
            start = time.perf_counter()
            bad = rule.rejects(alone)
            self.seconds[rule.name] += time.perf_counter() - start
            self.rejected[rule.name] += bad
            good &= not bad
        if self.seen == SAMPLE_TEXTS:
            self.rules.sort(key=lambda r: -self.rejected[r.name] / max(self.seconds[r.name], 1e-9))
        return good


def _judged(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...], figures: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    cascade = Cascade(rules, figures)
    for block, bodies in byte_blocks(batches):
        columns: list[list] = [[] for _ in figures]
        kept = []
        for body in bodies:
            text = Text(body)
            for name, column in zip(figures, columns):
                column.append(getattr(text, name))
            kept.append(cascade.passes(text))
        yield replace_last(block, **{n: pa.array(c, pa.int64()) for n, c in zip(figures, columns)}, passes_rules=pa.array(kept, pa.bool_()))


def judge(docs: DataFrame, keep: list[str], text: str = "text", rules: tuple[Rule, ...] = RULES, figures: tuple[str, ...] = FIGURES) -> DataFrame:
    """The ``keep`` columns, the whole-number ``figures`` of each text and ``passes_rules``.

    Figures that are not reported are worked out only for texts that reach a rule which
    needs them. The order of the rules never changes a verdict. A null text has no words.
    Rows map one to one, repeated ones too; other columns are not read, and an empty table
    gives an empty one.
    """
    schema = docs.select(*keep).schema
    for name in figures:
        schema = schema.add(name, LongType())
    rows = docs.select(*keep, F.col(text).cast("binary").alias("text_bytes"))
    return rows.mapInArrow(lambda it: _judged(it, rules, figures), schema.add("passes_rules", BooleanType()))
