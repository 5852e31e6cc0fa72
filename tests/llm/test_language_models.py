"""Filter orders, phrases and token ids, against brute force and the library."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablehealth.llm import collocations, filter_audit, subword_pieces
from tablehealth.llm.queries import document_collocations, document_filter_audit, document_tokens
from tests.conftest import data_dir
from tests.llm.corpus import DOCUMENTS, documents, no_documents, odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows) -> list[str]:
    """The filters that each row (doc_id, text) fails, by their plain definitions."""
    least: dict[str, int] = {}
    for r in rows:
        least[r.text or ""] = min(r.doc_id, least.get(r.text or "", r.doc_id))
    found = []
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        rules = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": r.doc_id > least[text],
        }
        found.append("".join(name for name, failed in rules.items() if failed))
    return found


def audit(rows, labels: dict[int, tuple[int, int]]) -> dict[tuple, list[int]]:
    """All orders applied one after the other."""
    out = defaultdict(lambda: [0] * 6)
    shapley = Counter()
    parts = {r.lang or "" for r in rows}
    for order in map("".join, permutations("ABCDE")):
        for part in parts:
            for step in range(1, 6):
                out[part, order, step]
        for r, failed in zip(rows, failures(rows), strict=True):
            part, gone = r.lang or "", False
            good, toxic = labels.get(r.doc_id, (0, 0))
            for step, name in enumerate(order, 1):
                here = not gone and name in failed
                row = out[part, order, step]
                shapley[part, name] += here
                row[2] += gone and name in failed
                gone = gone or here
                for i, value in enumerate([not gone, here, None, failed == name, here and good, here and toxic]):
                    row[i] += value or 0
    return {key: [*row, shapley[key[0], key[1][key[2] - 1]]] for key, row in out.items()}


def test_filter_orders_of_the_corpus_equal_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{data_dir()}/labels.parquet").collect()}
    found = {tuple(r[:3]): list(r[3:]) for r in document_filter_audit(spark, data_dir()).collect()}
    assert found == audit(docs, labels)


def test_smaller_ids_in_later_files_retract_earlier_ones(spark, scratch):
    draw = random.Random(5)
    texts = [sentence(i, draw.choice([50, 250])) for i in range(6)] + ["", None, "A # b"]
    rows = [(i, draw.choice(texts), draw.choice(["xx", "yy", None]), "a", 0) for i in range(120)]
    path, out = os.path.join(scratch, "docs.parquet"), os.path.join(scratch, "out")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)], "doc_id bigint, quality int, toxic int")
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    for first in (80, 40, 0):
        spark.createDataFrame(rows[first : first + 40], DOCUMENTS).repartition(3).write.mode("append").parquet(path)
        found = filter_audit.audit_filters(spark, path, labels, out)
        assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == audit(spark.createDataFrame(rows[first:], DOCUMENTS).collect(), known)
    again = filter_audit.audit_filters(spark, path, labels, out)
    assert {tuple(r[:3]): list(r[3:]) for r in again.collect()} == audit(spark.createDataFrame(rows, DOCUMENTS).collect(), known)


def test_filter_audit_of_odd_rows(spark, scratch):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, None)], "doc_id bigint, quality int, toxic int")
    odd_documents(spark).write.parquet(f"{scratch}/odd.parquet")
    found = filter_audit.audit_filters(spark, f"{scratch}/odd.parquet", labels).where("filter_order = 'EABCD'").collect()
    first = {r.part: r for r in found if r.step == 1}
    assert {p: (r.kept, r.removed, r.good_lost) for p, r in first.items()} == {"xx": (3, 1, 1), "yy": (3, 0, 0), "": (0, 3, 0)}
    no_documents(spark).write.parquet(f"{scratch}/none.parquet")
    assert filter_audit.audit_filters(spark, f"{scratch}/none.parquet", labels).count() == 0


def best_phrases(rows, min_count: int) -> set[tuple]:
    """All counts of phrases of up to three words, and what follows from them."""
    counts, sizes = Counter(), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    inside = {
        (lang, part)
        for (lang, words), a in phrases.items()
        if len(words) == 3
        for part in (words[:2], words[1:])
        if 100 * a >= 50 * counts[lang, part]
    }
    ranked = defaultdict(list)
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:2000], 1)
    }


def test_phrases_of_the_corpus_equal_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").collect()
    assert {tuple(r[:8]) for r in document_collocations(spark, data_dir()).collect()} == best_phrases(docs, 10)


def test_set_phrases_are_compacted_across_partitions(spark):
    phrase = sentence("licence", 30, "yy")
    texts = {i: f"start{i % 2} {phrase} end{i % 3}, {sentence(i, 20)}; the The tHe the" for i in range(40)} | {99: None}
    docs = documents(spark, texts).repartition(7)
    found = collocations.collocations(docs).collect()
    assert {tuple(r[:8]) for r in found} == best_phrases(docs.collect(), 10)
    assert {r.path for r in found if r.phrase in phrase} == {phrase}
    assert [r.path for r in found if r.phrase == "the the the"] == ["the the the"]


def test_phrases_of_odd_rows(spark):
    odd = odd_documents(spark)
    found = collocations.collocations(odd, min_count=2).collect()
    assert {tuple(r[:8]) for r in found} == best_phrases(odd.collect(), 2)
    assert sorted(collocations.collocations(odd, min_count=2, max_vocabulary=0).collect()) == sorted(found)
    assert collocations.collocations(no_documents(spark)).count() == 0


def test_sums_of_sorted_rows_do_not_depend_on_batches():
    draw = np.random.default_rng(3)
    keys = np.sort(draw.integers(0, 40, 500))
    for cuts in ([], [1, 2, 250], list(range(0, 500, 7))):
        sums, parts = collocations.SortedSums(), []
        for part in np.split(keys, cuts):
            parts.append(sums.add([part, np.ones(len(part), np.int64)]))
        parts.append(sums.add([keys[:0], keys[:0]], end=True))
        assert dict(zip(*map(np.concatenate, zip(*parts)), strict=True)) == Counter(keys.tolist())


@pytest.fixture(scope="module")
def model() -> bytes:
    return subword_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return subword_pieces.PieceEncoder(model)


fragments = st.sampled_from(
    ["a", "s", "th", "ing", "ation", "é", "́", "▁", " ", "   ", "\n", "\t", "\r\n", "\0", "𝒳", "梦", "日本", ".", "...", "--", "=", "12", "</s>", "<0x0A>", "B"]
)


@settings(max_examples=500, deadline=None)
@given(text=st.one_of(st.text(), st.lists(fragments, max_size=30).map("".join)))
def test_ids_equal_those_of_the_library(encoder, text):
    assert encoder.encode(text) == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_neighbouring_pieces_are_encoded_as_the_library_does(encoder):
    draw = random.Random(6)
    pieces = sorted(encoder.ids)
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(2, 5))).replace("▁", " ")
        assert encoder.encode(text) == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_long_runs_are_encoded_in_time_that_grows_with_them(encoder):
    for text in ("a" * 100_000, "9" * 50_000 + "ab" * 50_000, " " * 5_000):
        assert encoder.encode(text) == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_ids_of_the_corpus(spark, encoder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir()}/documents.parquet").collect()}
    rows = document_tokens(spark, data_dir()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoder.library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()


def test_ids_of_odd_rows(spark, model):
    odd = odd_documents(spark).withColumn("token_ids", F.lit("replaced"))
    rows = subword_pieces.decode_ids(subword_pieces.encode_texts(odd, model), model).collect()
    assert len(rows) == 10 and all(r.decoded == (r.text or "") for r in rows)
    assert [r.token_ids for r in rows if not r.text] == [[1, 2]] * 3
    assert subword_pieces.encode_texts(no_documents(spark), model).count() == 0
