"""Text operators against their public libraries and brute-force versions, on made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
import tiktoken

from stationseg.llm import bpe, lattice_lm, links, piece_counts, ppm_language, pseudonyms, shingle_join
from stationseg.llm.queries import tokenizer_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ODD = [None, "", " ", "  a  b ", "\n\n x\ty\x0b", "The THE the", "▁a ▁", "漢字 é　x", "don't 12345", "ab" * 700, "a" * 3000, "same text here", "same text here"]


def rows(spark, texts):
    """Rows with a column whose name the results use too."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_bpe_matches_the_library_and_decodes(spark):
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.encode(rows(spark, ODD), ranks, ["doc_id"])
    assert {r.doc_id: r.tokens for r in coded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    back = bpe.decode(coded, ranks, ["doc_id"]).collect()
    assert {r.doc_id: bytes(r.body).decode() for r in back} == {i: t or "" for i, t in enumerate(ODD)}
    assert bpe.encode(rows(spark, []), ranks, ["doc_id"]).count() == 0


def test_decoding_keeps_the_order_of_many_short_texts_and_one_very_long():
    decoder = bpe.Decoder({bytes([i]): i for i in range(256)})
    for lengths in ([i % 4 for i in range(100_000)], [4_000_000]):
        ends = np.cumsum([0, *lengths])
        raw = (np.arange(ends[-1]) * 7919 % 251).astype(np.uint8)
        assert decoder.decode(raw.astype(np.int32), ends) == [raw[i:j].tobytes() for i, j in zip(ends, ends[1:])]


def test_token_counts_match_the_library(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = piece_counts.count_tokens(rows(spark, ODD), path, ["doc_id"]).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode(t or "")) for i, t in enumerate(ODD)}


def test_code_length_equals_a_plain_recursion(spark):
    samples = {"aa": ["banana bandana ananas"], "bb": ["kiwi wiki kilo"]}
    model = ppm_language.fit(samples)

    def bits(language, context, byte):
        text = [b" " + w.encode() + b" " for t in samples[language] for w in t.split()]
        after = [t[i + len(context)] for t in text for i in range(len(t) - len(context)) if t[i:i + len(context)] == context and i + len(context) > 0]
        shorter = (lambda: bits(language, context[1:], byte)) if context else (lambda: 8.0)
        if not after:
            return shorter()
        total = len(after) + len(set(after))
        return -math.log2(after.count(byte) / total) if byte in after else -math.log2(len(set(after)) / total) + shorter()

    for word in ("banana", "kiwis", "zé"):
        text = b" " + word.encode() + b" "
        want = [sum(bits(lang, text[max(0, i - ppm_language.ORDER):i], text[i]) for i in range(1, len(text))) for lang in model.languages]
        assert model.word_bits([word])[0] == pytest.approx(want, rel=1e-4)
    got = ppm_language.predict(rows(spark, ["banana", "wiki", "12 !", None]), model, ["doc_id"]).collect()
    assert [r.lang_pred for r in sorted(got)] == ["aa", "bb", "und", "und"]


def segmentations(text, pieces):
    """All ways to cut a text into pieces."""
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        found, last = [], 0
        for i, cut in enumerate([*cuts, 1], 1):
            if cut:
                found.append(text[last:i])
                last = i
        if all(p in pieces for p in found):
            yield found


PIECES = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "<0xC3>", "<0xA9>"]


def test_lattice_sums_all_segmentations(monkeypatch):
    scores = np.log([0.1 + 0.01 * i for i in range(len(PIECES))])
    of = dict(zip(PIECES, scores))
    words = ["abab", "b", "", "abba", "bbbbbaab", "abab"]
    ways = [[(w, math.exp(sum(of[p] for p in w))) for w in segmentations("▁" + word, of)] for word in words]
    totals = [sum(p for _, p in way) for way in ways]
    lattice = lattice_lm.Lattice(PIECES, scores)
    assert lattice.log_probabilities(words) == pytest.approx(np.log(totals))
    times = [3, 1, 2, 5, 1, 1]
    want = [sum(n * p / total * w.count(piece) for way, total, n in zip(ways, totals, times) for w, p in way) for piece in PIECES]
    assert lattice.expected_counts(words, times) == pytest.approx(want)
    # A character without a piece is spelt by its bytes.
    assert lattice.log_probabilities(["é"])[0] == pytest.approx(of["▁"] + of["<0xC3>"] + of["<0xA9>"])
    assert lattice.expected_counts(["é"], [2]).tolist() == [2, 0, 0, 0, 0, 0, 0, 2, 2]
    long = "ab" * 5000
    whole = lattice.log_probabilities([long])
    monkeypatch.setattr(lattice_lm, "PART", 7)
    assert lattice.log_probabilities([*words, long]) == pytest.approx([*np.log(totals), *whole])


def test_document_score_is_the_sum_over_segmentations(spark, monkeypatch):
    path = tokenizer_path("piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    docs = rows(spark, ["the cat sat", "The dog", None, "cats the"])
    score = lambda: {r.doc_id: r.score for r in lattice_lm.score(docs, docs.doc_id == 3, path, ["doc_id"]).collect()}
    words = spark.createDataFrame([(b"the", 2), (b"cat", 1), (b"sat", 1), (b"dog", 1)], "word binary, n long")
    scores, end = lattice_lm.learn_scores(words, model, 3)
    of = dict(zip(lattice_lm.read_pieces(model)[0], np.exp(scores)))
    assert sum(of.values()) + math.exp(end) == pytest.approx(1)
    chance = lambda word: sum(math.prod(of[p] for p in w) for w in segmentations("▁" + word, of))
    want = {i: (sum(math.log(chance(w)) for w in text.split()) + end) / math.log(10) for i, text in enumerate(["the cat sat", "the dog", "", "cats the"])}
    assert score() == pytest.approx(want)
    # The pieces' scores decide the likelihood of known words too.
    monkeypatch.setattr(lattice_lm, "learn_scores", lambda *_: (scores - 1, end))
    assert all(score()[i] < want[i] - 0.8 for i in (0, 1, 3))


def test_base_score_is_add_one_smoothing(spark):
    docs = rows(spark, ["a b a", "A c", None, "a new", "a new"])
    got = sorted(lattice_lm.score(docs, docs.doc_id >= 3, tokenizer_path("piece_bpe_32k.model"), ["doc_id"]).collect())
    counts, tokens, kinds = {"a": 3, "b": 1, "c": 1}, 8, 4  # three ends
    want = sum(math.log10((c + 1) / (tokens + kinds + 1)) for c in (counts["a"], 0, 3))
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(4, 4, 8), (3, 3, 8), (1, 1, 8), (3, 2, 8), (3, 2, 8)]
    assert got[3].base_score == pytest.approx(want) and got[3].score == got[4].score < 0


def test_pseudonyms_keep_format_and_links():
    # All values are made up for this test.
    key = b"key of a test"
    text = "card 4111 1111 1111 1111, mail ann.b@mail.example.com, call +1 (212) 555-0123, host 10.0.0.1, on 2024-02-29. token = \"00ff00ff00ff00ff00ff\""
    out, n = pseudonyms.pseudonymise(text, key)
    assert n == 6 and len(out.split()) == len(text.split())
    for part in ("4111", "ann.b@", "555-0123", "10.0.0.1", "2024-02-29", "00ff00ff"):
        assert part not in out
    card = "".join(c for c in out.split(",")[0] if c.isdigit())
    assert pseudonyms._check_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise("again 10.0.0.1", key)[0].split()[1] in out
    assert pseudonyms.pseudonymise("in 1999, 4111111111111112 parts, 1.2.3", key) == ("in 1999, 4111111111111112 parts, 1.2.3", 0)
    assert sorted(pseudonyms.permute(i, 1000, key, "x") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize("length", [5_000, 100_000])
def test_long_values_get_pseudonyms(length):
    # All values are made up for this test.
    key, draw = b"key of a test", random.Random(length)
    for letters, layout in (("0123456789abcdef", "token={}"), ("abcXYZ019+/", "password: {}"), ("abcxyz019", "to {}@mail.example.com")):
        value = "a" + "".join(draw.choices(letters, k=length - 2)) + "b"
        out, n = pseudonyms.pseudonymise(layout.format(value), key)
        start = layout.index("{")
        new = out[start:start + length]
        kinds = lambda s: [(c.isdigit(), c.isupper(), c.isalnum() or c) for c in s]
        assert n == 1 and len(out) == len(layout) - 2 + length
        assert set(new) <= set("0123456789abcdef") if layout == "token={}" else kinds(new) == kinds(value)
        assert pseudonyms.pseudonymise("again " + layout.format(value), key)[0] == "again " + out
        # A change at either end changes the pseudonym from end to end.
        for other in ("c" + value[1:], value[:-1] + "c"):
            changed = pseudonyms.pseudonymise(layout.format(other), key)[0][start:start + length]
            assert all(changed[i:i + 100] != new[i:i + 100] for i in range(0, length, 100))


def test_long_values_are_permuted(monkeypatch):
    monkeypatch.setattr(pseudonyms, "PIECE", 2)
    values = [f"{i:04d}" for i in range(10_000)]
    assert sorted(pseudonyms.permute_characters(v, b"key of a test", "x") for v in values) == values


@pytest.mark.parametrize("n,threshold", [(3, 0.9), (5, 0.8)])
def test_similar_groups_match_all_pairs(spark, n, threshold):
    draw = random.Random(n)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two", "One  two"]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.randint(1, 150))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= round(100 * threshold) * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    got = shingle_join.similar_groups(rows(spark, texts), n=n, threshold=threshold).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def test_a_common_passage_makes_no_candidates(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [passage + "".join(f" w{k}x{i}" for i in range(90)) for k in range(40)]
    compared = []
    monkeypatch.setattr(shingle_join, "components", lambda edges: compared.append(edges.count()) or links.components(edges))
    got = shingle_join.similar_groups(rows(spark, [*texts, texts[7] + " more"]), n=5, threshold=0.8).collect()
    assert compared[0] == 1 and [r.component_id for r in sorted(got)] == [*range(40), 7]


def test_similar_groups_link_sets_of_very_different_sizes(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[at:at + n]) for at, sizes in ((0, (100, 150)), (500, (100, 199)), (1000, (100, 201)), (2000, (9, 14))) for n in sizes]
    got = shingle_join.similar_groups(rows(spark, texts), n=1, threshold=0.5).collect()
    assert [r.component_id for r in sorted(got)] == [0, 0, 2, 2, 4, 5, 6, 6]


def test_percent_encoded_text_takes_no_time():
    # The texts and addresses are made up for this test.
    text = "%D0%BF%D1%80" * 90_000
    start = time.perf_counter()
    assert pseudonyms.pseudonymise(text + " a@b", b"key of a test")[1] == 0
    assert time.perf_counter() - start < 2
    plain, signs = (pseudonyms.pseudonymise(t, b"key of a test")[0] for t in ("ann.b@mail.example.com", "%.ann.b@mail.example.com"))
    assert signs == "%." + plain and "ann" not in plain


def test_languages_without_labels_letters_or_short_texts(spark):
    long = [(1, "aa", "banana bandana ananas " * 9000), (2, "bb", "kiwi wiki kilo tiki " * 9000), (3, None, "bandana"), (4, None, "\u00b2 \u00bd \u2460")]
    docs = spark.createDataFrame(long, "doc_id long, lang string, text string")
    found = ppm_language.predict(docs, ppm_language.train(docs), ["doc_id"]).collect()
    assert [r.lang_pred for r in sorted(found)] == ["aa", "bb", "aa", "und"]
    unlabelled = docs.where("lang IS NULL")
    assert {(r.lang_pred, r.lang_score) for r in ppm_language.predict(unlabelled, ppm_language.train(unlabelled), ["doc_id"]).collect()} == {("und", 0.0)}
    assert ppm_language.predict(docs.where("doc_id > 9"), ppm_language.train(docs.where("doc_id > 9")), ["doc_id"]).count() == 0
