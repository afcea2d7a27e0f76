"""Filter audit, licence scan and phrase mining against brute force, on small rows made
up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import collocations as phrases
from coursepulse.llm import key_table
from coursepulse.llm.filter_audit import filter_audit
from coursepulse.llm.licence_texts import PHRASES, TEMPLATES
from coursepulse.llm.licences import Automaton, licence_spans, plain_words
from coursepulse.llm.queries import document_licences

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _clashing(docs):
    """Columns named like those that the operators make."""
    return docs.select("*", *(F.lit("x").alias(name) for name in ("part", "digest", "failed", "n", "n_words", "phrases", "spans", "good", "key")))


def test_filter_audit_matches_brute_force(spark):
    own = random.Random(3)
    texts = [" ".join(own.choice(["a", "bb", "Cé", "DD", "ee$"][: own.randint(1, 5)]) + own.choice(["", str(own.randint(0, 300))]) for _ in range(own.choice([3, 250]))) for _ in range(60)]
    texts += [None, "", " \t", "one " * 5000, *texts[:9], *texts[:4]]
    rows = [(i, text, "en", own.choice(["s", "t", None, ""])) for i, text in enumerate(texts)]
    own.shuffle(rows)
    labels = [(i, own.choice([0, 1, None]), own.choice([0, 1, None])) for i in range(0, 70, 2)]
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first: dict[str, int] = {}
    for i, text, *_ in sorted(rows, key=lambda row: row[0]):
        first.setdefault(text or "", i)

    def fails(i, text):
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}

    want = {}
    for part in ("s", "t", ""):
        mine = [(fails(i, text), *marks.get(i, (False, False))) for i, text, _, source in rows if (source or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if x[0][name]], [x for x in left if not x[0][name]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [name, len(left), len(gone), sum(x[0][name] for x in mine) - len(gone), sum(x[0][name] and sum(x[0].values()) == 1 for x in mine), sum(x[1] for x in gone), sum(x[2] for x in gone)]
        want.update({key: [*value[1:], total[value[0]]] for key, value in want.items() if key[0] == part})
    got = filter_audit(_clashing(spark.createDataFrame(rows, DOCS)), spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT"))
    assert {tuple(row[:3]): list(row[3:]) for row in got.collect()} == want


def test_repeated_and_missing_ids_in_the_filter_audit(spark):
    # One text under one id twice, without an id, and under a larger id: one row stays.
    docs = spark.createDataFrame([(4, "x", "en", "s"), (4, "x", "en", "s"), (None, "x", "en", "s"), (9, "x", "en", "s")], DOCS)
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0)], "doc_id BIGINT, quality INT, toxic INT")
    row = filter_audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (1, 3, 1)
    assert filter_audit(docs.where("false"), labels).count() == 0


def test_automaton_gives_matching_statistics():
    own = np.random.default_rng(5)
    sequences = [own.integers(0, 4, 60).tolist() for _ in range(4)]
    asked = own.integers(0, 5, 500).tolist()
    runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i, len(s) + 1)}
    automaton = Automaton.of(sequences)
    for end, (state, length) in enumerate(automaton.matches(asked), 1):
        assert length == max(n for n in range(end + 1) if tuple(asked[end - n : end]) in runs)
        if length:
            run = asked[end - length : end]
            assert automaton.places[state] == {(k, e) for k, s in enumerate(sequences) for e in range(length, len(s) + 1) if s[e - length : e] == run}


def test_licences_named_and_stated(spark, scratch):
    own = random.Random(8)
    vocabulary = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "the", "under", "x"]
    texts = [" ".join(own.choice(vocabulary) + own.choice(["", ",", "-", "É"]) for _ in range(own.randint(0, 60))).title() for _ in range(300)]
    notice = dict(TEMPLATES[1:])["mit"]
    texts += [None, "", "mit", "MIT\nLicense" * 3, f"Ünder {notice.replace('free of charge', 'free of any charge by Some Body')} end", " ".join(notice.split()[:12]), "word " * 40_000 + "cc-by"]
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text in enumerate(texts)], DOCS)
    _clashing(docs).write.parquet(f"{scratch}/documents.parquet")
    got = {row.doc_id: row for row in document_licences(spark, scratch).collect()}
    for i, text in enumerate(texts):
        words = plain_words(text or "")
        found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in found]
        row = got[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found})) and set(row.base_labels.split(",")) <= {*row["labels"].split(","), ""}
        assert 0 <= row.score <= 1
    stated, part = got[304], got[305]
    assert stated["labels"] == "mit" and stated.n_base == 0 and stated.spans[0].start == 1 and stated.spans[0].covered > 0.9
    assert part["labels"] == "" and part.score == 0
    assert licence_spans(docs.where("false")).count() == 0


def test_licences_that_share_their_words_are_told_apart(spark):
    docs = spark.createDataFrame([(i, text, "en", "s") for i, (_, text) in enumerate(TEMPLATES)], DOCS)
    for row in licence_spans(docs).collect():
        assert [span["label"] for span in row.spans] == [TEMPLATES[row.doc_id][0]]


def _brute_force(rows, least, top):
    count, sizes = Counter(), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    frequent = {key: a for key, a in count.items() if a >= least}
    inside = {(lang, words[i : i + k]) for (lang, words), a in frequent.items() for k in range(2, len(words)) for i in range(len(words) - k + 1) if a >= frequent[lang, words[i : i + k]]}
    ranked = []
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in inside:
            score, k = min((1000 * a * sizes[lang] // (frequent[lang, words[:k]] * frequent[lang, words[k:]]), k) for k in range(1, len(words)))
            ranked.append((lang, -score, -a, " ".join(words).encode(), frequent[lang, words[:k]], frequent[lang, words[k:]]))
    ranked.sort()
    place = Counter()
    for lang, score, a, phrase, left, right in ranked:
        place[lang] += 1
        if place[lang] <= top:
            yield lang, place[lang], phrase.decode(), -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("parts", [1, 7])
def test_collocations_match_brute_force(spark, parts, monkeypatch):
    own = random.Random(parts)
    words = ["a", "A", "b", "é", "É", "cc", "d\x01", "d", "\x0bq", "zz", *(f"rare{i}" for i in range(40))]
    texts = ["".join(own.choices(words, [9] * 10 + [1] * 40)[0] + own.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(own.randint(1, 80))) for _ in range(150)]
    texts += [None, "", "?!", "one two three four five six " * 30, "la " * 500, *texts[:5]]
    rows = [(i, text, own.choice(["en", "fr", None, "und"]), "s") for i, text in enumerate(texts)]
    docs = _clashing(spark.createDataFrame(rows, DOCS)).repartition(parts)
    monkeypatch.setattr(key_table.counted, "__defaults__", (500,))
    for top in (2000, 5):
        assert sorted(map(tuple, phrases.collocations(docs, 12, top).collect())) == sorted(_brute_force(rows, 12, top))
    assert phrases.collocations(docs.where("false"), 12).count() == 0


def test_phrases_that_straddle_tasks_are_added_up(spark):
    # A tiny share per task: all counts of a common phrase are spread over many.
    suffixes = spark.createDataFrame([("en", f"a b {k:03d} ", 1) for k in range(300)] + [("en", "a ", 50), ("en", "a c ", 3)], "lang STRING, suffix STRING, n BIGINT").repartitionByRange(20, "lang", "suffix")
    counts = suffixes.mapInArrow(phrases._count_phrases(100), "lang STRING, phrase STRING, n BIGINT").groupBy("phrase").agg(F.sum("n").alias("n")).where("n >= 100")
    assert dict(map(tuple, counts.collect())) == {"a": 353, "a b": 300}
