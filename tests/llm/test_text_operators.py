"""Corpus operators against plain Python, on small texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import exact_dedup, jobs, language_id, license_scan, line_dedup, mixing, packing, secret_scan, simhash, token_counts
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, start long, ids string"


def documents(spark, texts, langs=None, sources=None):
    """Documents with further columns named like those that operators add."""
    rows = [
        (i, text, (langs or ["en"] * len(texts))[i], (sources or ["src1"] * len(texts))[i], len(text or ""), None, -1, "x")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


LONG = " ".join(f"w{i % 997}" for i in range(60_000))
ODD = [None, "", " \t\n", "a", "A b", "one two three four", "ONE two three  four", LONG, LONG + " end", "héllo wörld 日本語 x", "one two three four"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Exact deduplication


def test_exact_groups_keep_the_longest_then_the_smallest_id(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 4)
    got = {r.doc_id: r for r in index.add(documents(spark, ODD)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in ODD]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda j: (-len(ODD[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(group), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_index_remembers_earlier_batches(spark, tmp_path):
    docs = documents(spark, ["x y", "x  y", "z"])
    first = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 4).add(docs.where("doc_id = 0")).collect()
    assert first[0].kept
    again = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 4)
    later = {r.doc_id: (r.keep_id, r.kept) for r in again.add(docs.where("doc_id > 0")).collect()}
    assert later == {1: (0, False), 2: (2, True)}
    repeated = {r.doc_id: (r.keep_id, r.kept) for r in again.add(docs.where("doc_id > 0")).collect()}
    assert repeated == later and again.table().count() == 2
    assert again.add(docs.limit(0)).count() == 0


# SimHash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark):
    got = {r.doc_id: r.hex for r in simhash.fingerprints(documents(spark, ODD)).select("doc_id", simhash.as_hex().alias("hex")).collect()}
    assert got == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(ODD)}


@pytest.mark.parametrize("full_bucket", [1000, 2])
def test_linked_fingerprints_share_a_component(spark, full_bucket):
    rnd = random.Random(4)
    prints = [0, 1, 3, 1 << 63]
    for _ in range(40):  # chains of changed bits
        value = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 5)):
            prints.append(value)
            for _ in range(rnd.randint(1, 3)):
                value ^= 1 << rnd.randrange(64)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), full_bucket)
    found = {r.node: r.component for r in simhash.components(links).collect()}
    label = {p: p for p in signed}
    for _ in prints:
        for a, p in zip(prints, signed):
            for b, q in zip(prints, signed):
                if (a ^ b).bit_count() <= 2:
                    label[p] = label[q] = min(label[p], label[q])
    assert {p: found.get(p, p) for p in signed} == label


def test_near_duplicates_cover_every_document(spark):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, ODD)).collect()}
    assert len(got) == len(ODD) and got[1] == got[2] == 0 and got[8] == 7 and got[10] == got[6] == 5
    assert simhash.near_duplicates(documents(spark, ODD).limit(0)).count() == 0


# Packing


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    texts = ODD + ["a  b\n c's ", "<|endoftext|> 12ab", " lead", "tab\t x  y"]
    docs = documents(spark, texts).repartition(5)
    sequences = packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"), length=64).cache()
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = packing.pieces(sequences).orderBy("doc_id", "start").collect()
    total = 0
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        ids = b"".join(bytes(p.ids) for p in own)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(expected)}
        total += len(expected)
    rows = sequences.orderBy("sequence_id").collect()
    assert [r.sequence_id for r in rows] == list(range(-(-total // 64)))
    assert [len(r.ids) // 4 for r in rows] == [64] * (total // 64) + [total % 64] * (total % 64 > 0)
    assert all([p.offset for p in r.pieces] == np.cumsum([0] + [p.length for p in r.pieces])[:-1].tolist() for r in rows)
    assert packing.pack(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


# Mixing


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 50), ("b", "y", 60)], "level_0 string, level_1 string, tokens long"
    )
    got = mixing.budgets(leaves, 2, [{"a": 1.0}, {"y": 3.0}], F.lit(400.0), 1)
    # b can use 110 of its 200, and leaves 90 to a; a's x can use 10 of its 72.5, and leaves the rest to y.
    assert {(r.level_0, r.level_1): round(r.budget, 6) for r in got.collect()} == {("a", "x"): 10, ("a", "y"): 280, ("b", "x"): 50, ("b", "y"): 60}


def size(text):
    return len(re.findall(r"[\x21-\x7E]{1,4}|[^\x00-\x7F]", text or "")) + 1


def test_nodes_of_weight_zero_are_left_out(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 50), ("c", "x", 60)], "level_0 string, level_1 string, tokens long"
    )
    got = mixing.budgets(leaves, 2, [{"b": 0.0}, {"y": 0}], F.lit(40.0), 1)
    assert {(r.level_0, r.level_1): round(r.budget, 6) for r in got.collect()} == {("a", "x"): 10, ("a", "y"): 0, ("b", "x"): 0, ("c", "x"): 30}
    none = mixing.mix(documents(spark, ODD), [F.col("lang")], [{"en": 0}])
    assert {r.copies for r in none.collect()} == {0}


def test_sizes_follow_the_tokenizer_in_all_scripts(spark):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [
        "The quick brown fox jumps over the lazy dog, and nobody in the village knew what to make of it. " * 3,
        "Der schnelle braune Fuchs springt über den faulen Hund, und niemand im Dorf wusste davon. " * 3,
        "今天天气很好，我们去公园散步。孩子们在草地上踢足球，老人坐在长椅上聊天。" * 3,
    ]
    for r in documents(spark, texts).select("text", mixing.tokens().alias("size")).collect():
        assert r["size"] == size(r.text) and 0.45 < r["size"] / len(tokenizer.encode(r.text).ids) < 1.5


def test_mix_meets_each_leafs_budget_within_one_document(spark):
    rnd = random.Random(2)
    texts = [None, ""] + ["w " * rnd.randint(1, 30) for _ in range(600)]
    langs = [None] + [rnd.choice(["en", "en", "en", "de"]) for _ in texts[1:]]
    docs = documents(spark, texts, langs)
    mixed = mixing.mix(docs, [F.col("lang")], [{"de": 2.0}], max_epochs=3).cache()
    assert mixed.count() == len(texts) and mixed.select("doc.*").columns == docs.columns
    total = sum(size(t) for t in texts)
    own = {lang: sum(size(t) for t, x in zip(texts, langs) if x == lang) for lang in (None, "en", "de")}
    assert own[None] == 1  # the null language is a leaf of its own, and full
    left = total - 3
    de = min(left * 2 / 3, 3 * own["de"])
    read = {r[0]: r[1] for r in mixed.groupBy("path.level_0").agg(F.sum(F.col("tokens") * F.col("copies"))).collect()}
    assert read[""] == 3 and 0 <= read["de"] - de <= 31 and -1 <= read["en"] - (left - de) <= 31
    assert mixing.mix(docs.limit(0), [F.col("lang")], [{}]).count() == 0


# Language identification


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = jobs.predicted_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    right, total = got.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right / total > 0.95


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, [None, "", "12 + 3", "the cat", "THE CAT", "x"])
    prototypes = language_id.learn(documents(spark, ["the cat sat", "le chat noir", None], ["en", "fr", "fr"]))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, prototypes).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert got[3] == got[4] and got[3][0] == "en" and 0 < got[3][1] <= 1
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.learn(docs.limit(0)) == {}


# Licences


def test_templates_allow_only_what_their_markup_says():
    automaton = license_scan.TemplateAutomaton({"t": ["use <<beginOptional>>and sell<<endOptional>> by <<var:2>> is free"]})

    def found(text):
        return automaton.matches(license_scan.words(text.encode()))

    assert found("Use, by is FREE") == [("t", 0, 4)]
    assert found("now use and sell by two words is free") == [("t", 1, 8)]
    assert found("use and by me is free") == found("use by one two three is free") == found("use by is") == []


def test_a_licence_needs_all_its_mandatory_wording():
    automaton = license_scan.TemplateAutomaton(license_scan.TEMPLATES)

    def labels(text):
        return {label for label, _, _ in automaton.matches(license_scan.words(text.encode()))}

    def filled(template, holder):
        return re.sub(r"<<var:\d+>>", holder, re.sub(r"<<(begin|end)Optional>>", "", template))

    texts = license_scan.license_texts
    licences = [("mit", texts.MIT), ("isc", texts.ISC), ("bsd", texts.BSD), ("bsd", texts.BSD_4), ("apache-2", texts.APACHE_2), ("gpl-3", texts.GPL_3)]
    assert "advertising" in texts.BSD_4
    for label, template in licences:
        whole = filled(template, "the authors")
        assert label in labels("Copyright\n" + whole + "\nmore")
        assert label not in labels(whole.rstrip().rpartition(" ")[0]), label
        middle = whole.index(" ", len(whole) // 2)
        assert label not in labels(whole[:middle] + " unless told otherwise" + whole[middle:]), label
    mit = filled(texts.MIT, "the authors or copyright holders")
    assert labels(mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED")) == set()
    two_clauses = re.sub(r"<<beginOptional>><<beginOptional>>3.*?written permission\.<<endOptional>>", "", texts.BSD, flags=re.S)
    assert "Neither" not in two_clauses and labels(filled(two_clauses, "the regents and contributors")) == {"bsd"}


def test_notices_are_counted_at_every_place(spark, tmp_path):
    texts = [None, "", "under the MIT license; under the mit-license. Apache License, Version 2.0", "CC BY-NC", "éunder the mit license"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.licenses(spark, str(tmp_path)).collect()}
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (13, 3, 0, 8, "apache-2,mit")
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels, got[0].score) == (0, 0, None, "", 0.0)
    assert got[3].labels == "cc-by-nc" and got[3].score == 1.0 and got[4].n_base == 0


# Secrets


def test_spans_equal_those_of_a_regular_expression_engine():
    automaton = secret_scan.SecretAutomaton()
    first = automaton.linked()
    engines = [re.compile(r.pattern, re.I if r.ignore_case else 0) for r in secret_scan.RULES[:2]] + [re.compile("[0-9a-f]+")]
    # Made-up fragments of credentials.
    parts = ["token", "SECRET", "api_key", "passwd", "=", ":", " ", '"', "'", "a0", "é", "abcdef", "AKIA", "B2", "0123456789abcdef", "-", "\n"]
    rnd = random.Random(5)
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 14)))
        expected = [
            (m.start(), m.end(), rule)
            for rule, engine in enumerate(engines)
            for m in engine.finditer(text)
            if len(m[engine.groups]) >= secret_scan.RULES[rule].least
        ]
        assert [s for s in automaton.spans(text.encode(), first) if s[2] < 3] == sorted(expected, key=lambda s: (s[0], s[2])), text


def test_a_private_key_is_found_with_all_its_lines():
    automaton = secret_scan.SecretAutomaton()
    first, kind = automaton.linked(), [r.kind for r in secret_scan.RULES].index("private_key")
    # Made-up keys, of random characters.
    rnd = random.Random(11)
    lines = ["".join(rnd.choices("ABCDEFGHabcdefgh0123456789+/", k=k)) for k in (64, 64, 64, 23)]
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(lines) + "="
    head = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}{head}{body}\n{end}", f"{begin}\n{body}", f"{begin}{head}{body}", begin]
    keys += [keys[0].replace("\n", "\r\n"), keys[0].replace("\n", "\\n"), keys[2].replace("\n", "\\n"), keys[0].replace("\n", " "), keys[0].replace("\n", "\n    ")]
    for key in keys:
        for after in ["", "\nThe key ends here.", f"\n-----BEGIN CERTIFICATE-----\n{body}\n-----END CERTIFICATE-----"]:
            text = f"é: {key}{after}\n\n{keys[0]}\n"
            spans = [text[a:b] for a, b, rule in automaton.spans(text.encode(), first) if rule == kind]
            assert spans == [key, keys[0]], text


def test_secrets_of_odd_documents(spark):
    # A made-up token.
    docs = documents(spark, [None, "", "é ghp_" + "a1B2" * 9, LONG])
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan(docs).collect()}
    assert got == {0: [], 1: [], 2: [("github", 2, 42)], 3: []}


# Token counts


def test_counts_equal_the_best_segmentation():
    costs = {"a": 2.0, "b": 2.0, "ab": 3.0, "ba": 2.5, "aba": 4.4, " a": 1.0, " ": 1.0}
    counter = token_counts.PrefixCounter(costs)

    def best(word):
        table = [(0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            spelt = (table[end - 1][0] + size * 5_400_000, table[end - 1][1] + size)
            ways = [(table[i][0] + round(costs[word[i:end]] * 1e6), table[i][1] + 1) for i in range(end) if word[i:end] in costs]
            table.append(min([spelt, *ways]))
        return table[-1][1]

    rnd = random.Random(6)
    for _ in range(3000):
        word = " " + "".join(rnd.choices("abé", [5, 5, 1], k=rnd.randint(0, 12)))
        assert counter[word] == best(word), word


def test_token_counts_of_odd_documents(spark):
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents(spark, ODD), vocabulary("piece_bpe_32k.model")).collect()}
    assert got[0] == got[1] == got[2] == (0, 0) and got[5] == got[10] and got[7][0] == 60_000


# Line deduplication


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_all_lines_within_two_edits_are_linked(spark):
    rnd = random.Random(8)
    texts = set()
    for _ in range(25):
        line = "".join(rnd.choices("abcé", k=rnd.randint(8, 14)))
        for _ in range(5):
            texts.add(line)
            at = rnd.randrange(len(line))
            line = line[:at] + rnd.choice(["", "x", "yz"]) + line[at + rnd.randint(0, 1) :]
    texts = sorted(texts)
    rows = line_dedup.lines(documents(spark, texts))
    got = {tuple(sorted((bytes(r.a), bytes(r.b)))) for r in line_dedup.near_lines(rows, min_chars=6, short_chars=6).collect()}
    ids = {t: hashlib.md5(t.encode()).digest() for t in texts}
    expected = {tuple(sorted((ids[a], ids[b]))) for a in texts for b in texts if a < b and min(len(a), len(b)) >= 6 and distance(a, b) <= 2}
    assert got == expected


def near(a, b):
    shorter = min(len(a), len(b))
    edits = 2 if shorter >= 30 else 1 if shorter >= 10 else 0
    return re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and distance(a, b) <= edits


def test_lines_of_all_lengths_repeat_within_their_edits(spark):
    rnd = random.Random(9)
    texts = set()
    for size in [7, 9, 10, 11, 20, 28, 29, 30, 31, 33] * 2:
        line = "".join(rnd.choices("abcdefghé1", k=size))
        for _ in range(4):
            texts.add(line)
            at = rnd.randrange(len(line))
            line = line[:at] + rnd.choice(["", "x", "y", "xy", "2"]) + line[at + rnd.randint(0, 1) :]
    texts = sorted(texts)
    stay = []
    for i, text in enumerate(texts):
        if not any(near(texts[j], text) for j in stay):
            stay.append(i)
    got = {r.doc_id: r.first_doc for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert set(got) == set(range(len(texts))) - set(stay) and len(got) > 10
    assert all(first in stay and near(texts[first], texts[i]) for i, first in got.items())


def test_numbers_dates_and_code_lines_stay(spark):
    lines = [f"{text}{i:04}" for text in ("Opening 2021-08-", "The quarterly report of the committee has page ", "x = rows[") for i in range(700)]
    docs = documents(spark, ["\n".join(lines), lines[5], lines[900] + "!"])
    got = line_dedup.repeated_lines(docs).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 0, 5), (2, 0, 0, 900)]


def test_a_text_of_very_many_lines_loses_its_repeats(spark):
    text = "\n".join(f"line {i % 50_000}" for i in range(100_000))
    docs = documents(spark, [text])
    [row] = line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs)).collect()
    assert row.text == "\n".join(f"line {i}" for i in range(50_000)) and row.n_lines == 100_000


def test_the_first_of_repeated_lines_stays(spark):
    line = "A line that is long enough to have near copies."
    docs = documents(spark, [None, "", f"short\n{line}\n\nshort", f"own\n{line[:-1]}!", f"  {line}\nshort", LONG])
    got = {r.doc_id: (r.text, r.n_lines, r.dropped) for r in line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs)).collect()}
    assert got == {
        0: (None, 0, []),
        1: ("", 1, []),
        2: (f"short\n{line}\n", 4, [3]),
        3: ("own", 2, [1]),
        4: ("", 2, [0, 1]),
        5: (LONG, 1, []),
    }
    none = docs.limit(0)
    assert line_dedup.without_repeats(none, line_dedup.repeated_lines(none)).count() == 0
