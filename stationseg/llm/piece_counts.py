"""Token counts of a sentencepiece BPE model, with a shortcut for whole tokens.

No vocabulary piece holds a word-start mark behind another character, so merges
never cross the start of a run of spaces and each such pre-token counts alone.
Vocabulary strings that encode alone as one token are proven so once, before
the job; pre-tokens equal to one count 1, and the library merges only the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

from stationseg.llm.arrow import replace_last, text_blocks

MARK = "▁"  # stands for a space in the vocabulary
#: Counts kept by a task; a full cache starts anew.
CACHED_COUNTS = 900_000
_RUNS = re.compile(" +[^ ]+| +")


def single_tokens(model: bytes) -> list[str]:
    """Strings that, behind a space, encode alone as exactly one token.

    Raises ValueError if merges could join text across the start of a word.
    """
    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        raise ValueError("the vocabulary joins text across spaces")
    if library.encode("a  b ", out_type=str) != library.encode("a", out_type=str) + library.encode(" b", out_type=str) + library.encode("", out_type=str) + [MARK]:
        raise ValueError("the model changes white space")
    words = [p[1:].replace(MARK, " ") for p in pieces if p.startswith(MARK) and len(p) > 1]
    return [w for w, ids in zip(words, library.encode(words, num_threads=1)) if len(ids) == 1]


def _count_batches(batches: Iterator[pa.RecordBatch], model: bytes, singles: list[str]) -> Iterator[pa.RecordBatch]:
    library = SentencePieceProcessor(model_proto=model)
    whole = dict.fromkeys([*singles, ""], 1)  # the last is a single space at the end of a text
    counts = dict(whole)  # by pre-token, without its first space
    for block, texts in text_blocks(batches):
        rows = []
        for text in texts:
            text = text.replace(MARK, " ")
            words = text.split(" ") if text else []
            rows.append([run[1:] for run in _RUNS.findall(" " + text)] if "" in words else words)
        unseen = [w for w in set().union(*rows) if w not in counts]
        if len(counts) + len(unseen) > CACHED_COUNTS:
            counts = dict(whole)
            unseen = [w for w in set().union(*rows) if w not in counts]
        counts.update(zip(unseen, map(len, library.encode(unseen, num_threads=1))))
        totals = [sum(map(counts.__getitem__, words)) for words in rows]
        yield replace_last(block, n_tokens=pa.array(totals, pa.int64()))


def count_tokens(docs: DataFrame, model_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row and ``n_tokens``, as the library counts its whole text.

    No begin, end or other special tokens are added. A null text has 0 tokens.
    Rows map one to one, repeated ones too; other columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, single_tokens(model)))
    rows = docs.select(*keep, F.col(text).cast("binary").alias("text_bytes"))
    schema = docs.select(*keep).schema.add("n_tokens", LongType())
    return rows.mapInArrow(lambda it: _count_batches(it, *shared.value), schema)
