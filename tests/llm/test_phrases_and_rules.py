"""Collocations, quality rules and fill-in-the-middle texts against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationseg.llm import collocations, fill_middle, quality_rules

SPACE = r"\x20\x09-\x0D"
TEXTS = [None, "", " ", "a", "  two words \n", "é ü x\tß", "<P> marked text here", "漢字 かな　x y z", "a b c d e f g a b c d e",
         "one line of words\none line of words\n \n\n one line of words\n", "x " * 70_000, "ab" * 100_000 + " end"]


def table(spark, texts):
    """Rows with columns that the results use too."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, form string, n int")


def plain_phrases(docs, least, top):
    """Collocations by counting every phrase in memory."""
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *words), a in often.items():
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        inside = lambda q: q[0] == lang and len(q) > len(words) + 1 and any(list(q[i:i + len(words)]) == words for i in range(1, len(q) - len(words) + 1))
        if not any(inside(q) and 100 * b >= 80 * a for q, b in often.items()):
            rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, sizes[lang], -score))
    return out


@pytest.mark.parametrize("ranges", [4_000_000, 500])
def test_phrases_match_plain_counts(spark, monkeypatch, ranges):
    monkeypatch.setattr(collocations, "RANGE_WORDS", ranges)
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "é", "zwölf", "x\x00y", "."]
    docs = [(draw.choice(["en", "en", None, "und", "fr"]), " ".join(draw.choices(words, weights=[9, 2, 6, 4, 4, 2, 1, 1, 3], k=draw.randint(0, 60)))) for _ in range(120)]
    docs += [("en", None), ("de", ""), ("en", "of the new york, " * 90), ("fr", "\t\n")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int")
    got = collocations.mine(rows, least=12, top=25).collect()
    assert sorted(map(tuple, got)) == plain_phrases(docs, 12, 25) and len(got) > 60
    assert collocations.mine(rows.where("n = 2")).count() == 0


def test_windows_end_before_rare_triples():
    """Made-up texts whose pairs repeat about 50 times and whose triples hardly ever do, but for one."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdefghijklmnopqrst", k=200)) for _ in range(100)] + ["a b c"] * 40
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array([t.encode() for t in texts], pa.binary())], ["lang", "text_bytes"])
    counted = [r for b in collocations._bucket_counts(iter([batch])) for r in b.to_pylist() if r["part"] >= 0]
    bits = np.zeros(2 << collocations.BUCKET_BITS - 3, np.uint8)
    for r in counted:
        part = collocations._frequent_buckets(pa.Table.from_pylist([r]), 30)["bits"][0].as_py()
        bits[r["part"] * len(part):][:len(part)] = np.frombuffer(part, np.uint8)
    rows = [r for b in collocations._shards(iter([batch]), bits, 1) for r in b.to_pylist()]
    sent = {r["head"]: collocations.Transducer.loads(r["data"]) for r in rows if r["head"]}
    assert len(sent[2].words[1]) > 300 and len(sent[3].words[2]) == 1 and sent[3].weights[2][0] >= 40


def test_transducers_add_up_and_compose():
    draw = np.random.default_rng(2)
    parts = [draw.integers(1, 4, (50, 4)).astype(np.uint64) for _ in range(3)]
    for p in parts:
        p[draw.random(50) < 0.3, 2:] = 0
    built = [collocations.Transducer.loads(collocations.Transducer.build(p, np.ones(50, np.int64)).dumps()) for p in parts]
    whole = collocations.Transducer.union(built)
    asked = draw.integers(1, 5, (40, 4)).astype(np.uint64)
    asked[:20, 1:] = 0
    asked[20:30, 2:] = 0
    rows = np.concatenate(parts)
    want = [int((rows[:, :k] == a[:k]).all(axis=1).sum()) for a in asked for k in [int((a != 0).sum())]]
    assert whole.compose(asked).tolist() == want and sum(want) > 100


def test_long_texts_are_split_between_pieces(monkeypatch):
    text = b"one two. three four five, six " * 50
    whole = collocations.Coder()("en", [text])
    monkeypatch.setattr(collocations, "SEGMENT_BYTES", 40)
    assert collocations.Coder()("en", [text]).tolist() == whole.tolist()


def figures(text):
    words = re.findall(f"[^{SPACE}]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_figures_and_verdicts(spark, monkeypatch):
    draw = random.Random(1)
    good = [" ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 9))) for _ in range(60)) for _ in range(30)]
    texts = TEXTS + good + [t.replace(" ", "$$ ") for t in good[:5]] + [t.upper() for t in good[:5]] + [good[0] + "\n" + good[0]]
    verdicts = []
    for sample in (0, 7, 1000):  # how long every rule is tried changes no verdict
        monkeypatch.setattr(quality_rules, "SAMPLE_TEXTS", sample)
        cascade = quality_rules.Cascade(quality_rules.RULES, quality_rules.FIGURES)
        verdicts.append([cascade.passes(quality_rules.Text((t or "").encode())) for t in texts])
    assert verdicts[0] == verdicts[1] == verdicts[2] == [False] * len(TEXTS) + [True] * 30 + [False] * 11
    got = sorted(quality_rules.judge(table(spark, texts), ["doc_id", "form"]).collect())
    assert [tuple(r)[2:-1] for r in got] == [figures(t or "") for t in texts] and [r.passes_rules for r in got] == verdicts[0]
    assert quality_rules.judge(table(spark, texts).where("n = 2"), ["doc_id"]).count() == 0


def test_cascade_runs_cheap_and_strict_rules_first(monkeypatch):
    monkeypatch.setattr(quality_rules, "SAMPLE_TEXTS", 5)
    slow = quality_rules.Rule("slow", lambda t: sum(range(20_000)) < 0)
    strict = quality_rules.Rule("strict", lambda t: t.n_words < 3)
    cascade = quality_rules.Cascade((slow, strict), ())
    assert [cascade.passes(quality_rules.Text(b"a b" if i % 2 else b"a b c")) for i in range(6)] == [True, False] * 3
    assert [r.name for r in cascade.rules] == ["strict", "slow"]


def moved(i, text):
    h = [int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    tokens = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_middle_matches_a_plain_version_and_restores(spark):
    texts = TEXTS * 12
    got = fill_middle.rearrange(table(spark, texts), ["doc_id"]).withColumn("back", fill_middle.restored()).collect()
    assert [tuple(r)[1:-1] for r in sorted(got, key=lambda r: r.doc_id)] == [moved(i, t or "") for i, t in enumerate(texts)]
    assert all(r.back == (texts[r.doc_id] or "") for r in got) and len({r.form for r in got}) == 3
    letters = fill_middle.rearrange(table(spark, texts), ["doc_id"], units="characters", rate=100).withColumn("back", fill_middle.restored()).collect()
    assert all(r.n == len(r.back) and r.back == (texts[r.doc_id] or "") for r in letters)
    assert fill_middle.rearrange(table(spark, texts).where("n = 2"), ["doc_id"]).count() == 0
    with pytest.raises(ValueError, match="markers"):
        fill_middle.rearrange(table(spark, texts), ["doc_id"], markers=("<P>", "<P>", "<M>"))


@pytest.mark.parametrize("share,runs", [(0.001, False), (0.4, False), (0.99, True)])
def test_boundary_sets_rank_and_select(share, runs):
    draw = np.random.default_rng(1)
    members = np.flatnonzero(draw.random(300_000) < share) + 100_000
    cuts = fill_middle.BoundarySet(members)
    assert (cuts.select(np.arange(1, len(members) + 1)) == members).all()
    asked = draw.integers(0, 500_000, 2000)
    assert (cuts.rank(asked) == np.searchsorted(members, asked, "right")).all()
    assert ("runs" in {kind for kind, _ in cuts.containers[2:5]}) == runs
