"""MinHash groups, runs of repeated words and phrases, each against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import collocations, jobs, minhash, periodic_runs
from quarry.llm.words import WordHasher, encoded

SCHEMA = "doc_id long, text string, lang string, size int, digest string, words int, count int, language string, found int"


def documents(spark, texts, langs=None, ids=None):
    """Documents with further columns named like those that operators add."""
    langs = langs or ["en"] * len(texts)
    rows = [(i, text, lang, 1, "x", 2, 3, "y", 4) for i, text, lang in zip(ids or range(len(texts)), texts, langs)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


LONG = " ".join(f"w{i % 1997}" for i in range(40_000))
ODD = [None, "", " \t\n", "a", "A", "a b c", "a b  C", "héllo wörld 日本語 x", "x" * 300_000 + " y", LONG, LONG + " end"]


# Words


def test_equal_words_and_no_others_have_equal_hashes():
    rnd = random.Random(1)
    words = [w for t in ODD for w in words_of(t)] + ["".join(rnd.choices("abÄ日", k=rnd.randint(1, 4))) for _ in range(5000)]
    hashes = WordHasher()(encoded(" ".join(words)))[0].tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


# MinHash


def shingle_set(text, size):
    words = words_of(text)
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def families(rnd):
    """Texts and copies with some words changed, so that many pairs are close to four fifths alike."""
    texts = []
    for _ in range(12):
        base = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([3, 5, 9, 40, 200]))]
        for _ in range(rnd.choice([1, 2, 12, 30])):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 40))):
                copy[rnd.randrange(len(copy))] = f"v{rnd.randrange(400)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("size", [4, 5])
def test_groups_are_those_of_all_pairs(spark, size):
    texts = ODD + families(random.Random(size))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(documents(spark, texts), shingle_words=size).collect()}
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_rows_that_share_an_id_are_answered_by_their_text(spark):
    texts = ["a b c d e f g h", "x y z", "x y z", "a b c d e f g h", None, None]
    got = minhash.near_duplicates(documents(spark, texts, ids=[5, 5, 7, 8, None, None])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 0, 0), (5, 1, 5), (5, 4, 5), (7, 1, 5), (8, 4, 5)]
    assert minhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


# Runs


def plain_runs(words, min_words):
    """Every lag over every place; the smallest lag of a stretch is its period."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i - start + lag >= max(min_words, 2 * lag):
                found.setdefault((start, i - start + lag), lag)
            i += 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_a_full_scan():
    rnd = random.Random(3)
    for _ in range(1500):
        words = [rnd.randrange(rnd.randint(1, 4)) for _ in range(rnd.randint(0, 60))]
        if words and rnd.random() < 0.5:
            start, lag = rnd.randrange(len(words)), rnd.randint(1, 8)
            for i in range(start + lag, len(words)):
                words[i] = words[i - lag]
        least = rnd.choice([3, 12])
        assert periodic_runs.runs(np.array(words, np.uint64), least) == plain_runs(words, least)


def test_a_text_that_splits_word_by_word_is_scanned_in_time():
    pairs = np.array([i // 2 if i % 2 else i // 2 + 2 for i in range(100_000)], np.uint64)  # only the outermost words occur once
    assert periodic_runs.runs(np.append(pairs, np.full(20, 7, np.uint64))) == [(100_000, 20, 1)]


def test_runs_collapse_to_one_period(spark):
    song = "la di da " * 5 + "Stop stop " * 3
    docs = documents(spark, ODD + [f"we sing {song} again", "go " * 12, "go " * 11])
    got = periodic_runs.find_runs(docs).orderBy("doc_id").collect()
    assert [r.n_words for r in got] == [len(words_of(t)) for t in ODD] + [24, 12, 11]
    assert got[9].runs == [(0, 40_000, 1997)] and len(got[9].collapsed.split()) == 1997
    assert got[-3].runs == [(2, 15, 3)] and got[-3].collapsed == "we sing la di da Stop stop Stop stop Stop stop again"
    assert got[-2].runs == [(0, 12, 1)] and got[-2].collapsed == "go"
    assert got[-1].runs == [] and got[-1].collapsed == "go " * 10 + "go"
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 6 + "x " + "c d e " * 4
    row = jobs.repetition(documents(spark, [text, None])).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (2, 0, 12, 2, 6000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256


# Phrases


def plain_phrases(texts, langs, min_count, share=100):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if n >= min_count}
        longer = Counter()
        for p, n in frequent.items():
            for a in range(len(p)):
                for b in range(a + 2, len(p) + 1):
                    if b - a < len(p):
                        longer[p[a:b]] = max(longer[p[a:b]], n)
        for p, n in frequent.items():
            if len(p) > 1 and 100 * longer[p] < share * n:
                score, cut = min((1000 * n * total[lang] // (frequent[p[:k]] * frequent[p[k:]]), k) for k in range(1, len(p)))
                found.add((lang, " ".join(p), n, frequent[p[:cut]], frequent[p[cut:]], total[lang], score))
    return found


@pytest.mark.parametrize("led", [collocations._LED, 3])
def test_phrases_and_scores_are_those_of_all_counts(spark, monkeypatch, led):
    monkeypatch.setattr(collocations, "_LED", led)  # 3: nearly every pair is dealt to several tasks
    rnd = random.Random(5)
    texts, langs = list(ODD), [None, "en", None, "en", "de", "en", "de", None, "en", "en", "en"]
    for _ in range(300):
        words = rnd.choices(["the", "The", "cat", "sat", "on", "mat.", "a,", "ß", "new york city", "b\nc"], [9, 3, 4, 4, 3, 2, 2, 1, 2, 1], k=rnd.randint(0, 60))
        texts.append(rnd.choice([" ", "\t", "  "]).join(words))
        langs.append(rnd.choice(["en", "en", "de", None]))
    docs = documents(spark, texts, langs).repartition(4)
    for share in (100, 60):
        got = collocations.collocations(docs, min_count=20, share=share).collect()
        assert len(got) > 50 and {tuple(r) for r in got} == plain_phrases(texts, langs, 20, share)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([("en", [1], 7 * big), ("en", [2], 3 * big), ("en", [1, 2], big)], "language string, words array<long>, count long")
    totals = spark.createDataFrame([("en", 1000 * big + 1)], "language string, n long")
    row = collocations._scores(counts.where("size(words) = 2"), counts, totals).first()
    assert row.score == 1000 * big * (1000 * big + 1) // (21 * big * big)


def test_best_phrases_are_ranked_by_score_then_count_then_bytes(spark):
    rows = [("en", p, n, s) for p, n, s in [("b", 5, 9), ("ä", 5, 9), ("a", 5, 9), ("c", 6, 9), ("d", 1, 10), ("e", 1, 1)]] + [("de", "z", 1, 1)]
    got = collocations.best(spark.createDataFrame(rows, "language string, phrase string, count long, score long"), 5).collect()
    assert sorted((r.language, r.rank, r.phrase) for r in got) == [("de", 1, "z"), ("en", 1, "d"), ("en", 2, "c"), ("en", 3, "a"), ("en", 4, "b"), ("en", 5, "ä")]


def test_no_documents_and_no_frequent_words_give_no_phrases(spark):
    assert collocations.collocations(documents(spark, ODD).limit(0)).count() == 0
    assert collocations.collocations(documents(spark, ["a b", None])).count() == 0
