"""Near-duplicates, shared passages and benchmark passages, against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from tablehealth.llm import decontaminate, near_duplicates, repeated_passages
from tablehealth.llm.queries import document_passages
from tests.conftest import data_dir
from tests.llm.corpus import documents, no_documents, odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def classes(docs) -> dict[int, int]:
    return {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}


def test_near_copies_share_a_class_and_others_do_not(spark):
    texts = {i: sentence(i, 200) for i in range(0, 40)}
    for i in range(10):
        words = texts[i].split()
        words[50 + i] = "changed"
        texts[100 + i] = " ".join(words)
        texts[200 + i] = texts[i].replace(" ", "\n ")
        texts[300 + i] = " ".join(sorted(words))
    found = classes(documents(spark, texts))
    for i in texts:
        assert found[i] == (i % 100 if 100 <= i < 300 else i)


def test_a_large_group_is_split_and_still_one_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 20)
    base = sentence("base", 300).split()
    texts = {i: " ".join([*base[:i], f"only{i}", *base[i + 1 :]]) for i in range(1, 250)}
    assert set(classes(documents(spark, texts)).values()) == {1}


def test_similar_texts_on_a_common_template_equal_brute_force(spark):
    template = sentence("template", 340)
    texts = {}
    for i in range(300):
        own = sentence(f"own{i}", 60).split()
        if i % 3 == 1:
            own[:20] = texts[i - 1].split()[340:360]
        texts[i] = " ".join([template, *own])
    sequences = {}
    for i, text in texts.items():
        words = text.split()
        sequences[i] = np.array([hash(tuple(words[j : j + 5])) for j in range(len(words) - 4)])
    expected = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if near_duplicates.alignment_similarity(sequences[j], sequences[i]):
                expected = {k: expected[j] if c == expected[i] else c for k, c in expected.items()}
    assert len(set(expected.values())) == 200
    assert classes(documents(spark, texts)) == expected


def test_alignment_respects_the_order():
    a = np.arange(1, 101, dtype=np.uint32)
    assert near_duplicates.alignment_similarity(a, a) == 1
    assert near_duplicates.alignment_similarity(a, np.delete(a, [3, 50])) == 0.98
    assert near_duplicates.alignment_similarity(a, np.roll(a, 50)) == 0
    assert near_duplicates.alignment_similarity(a, a[::-1]) == 0


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates.near_duplicates(odd_documents(spark)).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3, 4, 5, 6, 7]
    assert {r.class_id for r in found if r.doc_id in (2, 3, 4)} == {2}
    assert near_duplicates.near_duplicates(no_documents(spark)).count() == 0


def shared_words(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Word positions within windows of fifty words that another text has too."""
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    owners = defaultdict(set)
    for i, w in words.items():
        for j in range(len(w) - 49):
            owners[tuple(w[j : j + 50])].add(i)
    found = {i: {p for j in range(len(w) - 49) if len(owners[tuple(w[j : j + 50])]) > 1 for p in range(j, j + 50)} for i, w in words.items()}
    return {i: s for i, s in found.items() if s}


def found_words(rows) -> dict[int, set[int]]:
    found = defaultdict(set)
    for r in rows:
        found[r.doc_id] |= set(range(r.first_word, r.end_word))
    return dict(found)


def test_shared_passages_equal_brute_force(spark):
    draw = random.Random(2)
    passages = [sentence(f"shared{n}", n) for n in (40, 49, 50, 51, 75, 180)]
    texts = {
        i: f"{sentence(i, draw.randint(0, 90))} from{i} {draw.choice(passages)} to{i} {sentence(-i, 30)}" for i in range(60)
    }
    texts |= {100: sentence("twice", 60) + " x " + sentence("twice", 60), 101: texts[3], 102: ""}
    assert found_words(repeated_passages.repeated_passages(documents(spark, texts)).collect()) == shared_words(texts)


def test_passages_around_a_very_frequent_phrase_equal_brute_force(spark):
    phrase = sentence("licence", 40)
    texts = {}
    for i in range(6_000):
        pair = i // 2
        texts[i] = f"a{i} {sentence(i, 6)} {sentence(f'b{pair}', 6)} {phrase} {sentence(f'c{pair}', 5)} d{i} {sentence(-i, 6)}"
    assert found_words(repeated_passages.repeated_passages(documents(spark, texts)).collect()) == shared_words(texts)


def test_a_text_of_exactly_one_window_is_found_alone_in_its_partition(spark):
    text = sentence("window", 50)
    docs = documents(spark, {1: text, 2: text}).repartitionByRange(2, "doc_id")
    found = found_words(repeated_passages.repeated_passages(docs).collect())
    assert found == {1: set(range(50)), 2: set(range(50))}


def test_shared_passages_of_the_corpus(spark):
    rows = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text").collect()
    assert found_words(document_passages(spark, data_dir()).collect()) == shared_words({r.doc_id: r.text for r in rows})


def test_shared_passages_of_odd_rows(spark):
    assert repeated_passages.repeated_passages(odd_documents(spark)).count() == 0
    assert repeated_passages.repeated_passages(no_documents(spark)).count() == 0


def least_edits(pattern: str, text: str) -> int:
    """Edits between ``pattern`` and the part of ``text`` closest to it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edited_benchmark_passages_equal_a_full_alignment(spark):
    draw = random.Random(4)
    items = {i: sentence(f"item{i}", draw.randint(6, 25)) for i in range(12)}
    texts = {}
    for i in range(80):
        passage = list(items[i % 12])
        for _ in range(draw.randint(0, len(passage) // 7)):
            at = draw.randrange(len(passage))
            passage[at : at + draw.randint(0, 1)] = draw.choice(["", "é", "k"])
        texts[i] = sentence(i, 20) + " " + "".join(passage).upper() + "\n" + sentence(-i, 10)
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    rows = decontaminate.find_passages(documents(spark, texts), benchmark).select("doc_id", "passages").collect()
    budget = {i: min(int(len(t) * 0.1), (len(t) - 8) // 8) for i, t in items.items()}
    for r in rows:
        for i, item in items.items():
            edits = least_edits(item, texts[r.doc_id].lower().replace("\n", " "))
            found = [p.edits for p in r.passages if p.item_id == i]
            assert min(found, default=None) == (edits if edits <= budget[i] else None)


def test_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 300)
    items = [(i, sentence(f"item{i}", 15)) for i in range(9)] + [(None, None), (10, ""), (11, "short")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, {i: f"{sentence(i, 5)} {t} end" for i, t in items[:9]})
    rows = decontaminate.find_passages(docs, benchmark).collect()
    assert all([p.item_id for p in r.passages] == [r.doc_id] for r in rows)
    assert all(r.text[p.start : p.end] == items[r.doc_id][1] for r in rows for p in r.passages)


def test_benchmark_search_on_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, sentence(1, 80))], "item_id int, text string")
    rows = decontaminate.find_passages(odd_documents(spark), benchmark).collect()
    assert [len(r.passages) for r in rows] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 0]
    none = decontaminate.find_passages(odd_documents(spark), benchmark.limit(0)).collect()
    assert all(r.passages == [] for r in none)
    assert decontaminate.find_passages(no_documents(spark), benchmark).count() == 0
