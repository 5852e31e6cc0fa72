"""Secrets, personal data, chat formatting, the source mix and the pipeline."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tablehealth.llm import chat_format, mixing, personal_data, secret_scan
from tablehealth.llm.queries import document_mix, document_personal_data, document_secrets, formatted_conversations
from tests.conftest import data_dir
from tests.llm.corpus import DOCUMENTS, documents, no_documents, odd_documents, sentence


def span_texts(rows, column: str) -> dict[int, list[tuple[str, str]]]:
    return {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r[column]] for r in rows}


# Every credential in this file is made up for the tests.
RANDOM = "qX7vR2mK9pLw4TzB8nYc"


def test_secrets_of_each_kind(spark):
    texts = {
        1: f"é x password = 'hunter2hunter2' AKIA{'Z9' * 8} {'0123456789abcdef' * 2}",
        2: f"the value {RANDOM} was left here",
        3: "123e4567-e89b-42d3-a456-426614174000 some-long-hyphenated-compound-word " + "z" * 40,
        4: "password=short AKIASHORT deadbeef",
    }
    found = span_texts(secret_scan.find_secrets(documents(spark, texts)).collect(), "secrets")
    assert [k for k, _ in found[1]] == ["assign", "access", "hex"] and found[1][0][1].startswith("password")
    assert found[2] == [("entropy", RANDOM)]
    assert found[3] == found[4] == []
    allowed = secret_scan.find_secrets(documents(spark, texts), allowed=[RANDOM]).where("doc_id = 2").collect()
    assert allowed[0].secrets == []
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(documents(spark, texts)).collect()}
    assert clean[2] == "the value [SECRET] was left here" and clean[4] == texts[4]


def test_secrets_beside_known_formats_and_of_letters_only(spark):
    letters, key = "qXvRbmKdpLwTczBnYcHjSf", f"AKIA{'Z9' * 8}"
    texts = {
        1: f"keys {key}/{RANDOM} end",
        2: f"key {letters} end",
        3: "getUserNameFromRequestHeader HTTPServerConnectionFactory a-list-of-a-few-joined-words docs/reference/index2024",
        4: f"{RANDOM}-{'0123456789abcdef' * 2}-{RANDOM[::-1]}",
        5: "Donaudampfschifffahrtsgesellschaft iPhoneAccessoriesCatalogue SOME_LONG_CONSTANT_NAME",
    }
    found = span_texts(secret_scan.find_secrets(documents(spark, texts)).collect(), "secrets")
    assert found[1] == [("access", key), ("entropy", RANDOM)]
    assert found[2] == [("entropy", letters)]
    assert found[3] == found[5] == []
    assert [kind for kind, _ in found[4]] == ["entropy", "hex", "entropy"] and found[4][2][1] == RANDOM[::-1]


def test_sliding_entropy_equals_a_fresh_count():
    token = "aab1c2d2aaaaZZZZ" * 3
    for width in (4, 20):
        for i, bits in enumerate(secret_scan.window_entropies(token, width)):
            window = token[i : i + width]
            shares = [window.count(c) / width for c in set(window)]
            assert abs(bits + sum(p * secret_scan.math.log2(p) for p in shares)) < 1e-9


def test_secrets_of_odd_rows(spark):
    found = secret_scan.find_secrets(odd_documents(spark))
    assert found.count() == 10 and found.where("size(secrets) > 0").count() == 1
    assert secret_scan.redact_secrets(odd_documents(spark)).columns == odd_documents(spark).columns
    assert secret_scan.redact_secrets(no_documents(spark)).count() == 0


def test_personal_data_by_format(spark):
    texts = {
        1: "é a.b@c-d.example, 10.0.0.255 and 10.0.0.256",
        2: "4111 1111 1111 1111 then 4111 1111 1111 1112; +1 (555) 123-4567, +12",
        3: "1.2.3.4.5.6.7.8 x@y a@b.c@d.e",
    }
    rows = personal_data.personal_spans(documents(spark, texts)).join(documents(spark, texts), "doc_id").collect()
    found = span_texts(rows, "spans")
    assert found[1] == [("email", "a.b@c-d.example"), ("ip", "10.0.0.255")]
    assert found[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert found[3] == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]


def test_identifiers_of_unknown_format_are_found_by_their_context(spark):
    texts = {i: f"{sentence(i, 8)} write to user{i}@mail.example today {sentence(-i, 5)}" for i in range(8)}
    texts |= {20: "please write to @kim_77 today", 21: "chapter 12 today", 22: "write to @kim_77 later"}
    rows = personal_data.personal_spans(documents(spark, texts)).join(documents(spark, texts), "doc_id").collect()
    found = span_texts(rows, "spans")
    assert found[20] == [("context", "@kim_77")]
    assert found[21] == []


def discovered(spark, texts: dict[int, str]) -> dict[int, list[str]]:
    rows = personal_data.personal_spans(documents(spark, texts)).join(documents(spark, texts), "doc_id").collect()
    found = span_texts(rows, "spans")
    return {i: [value for kind, value in found[i] if kind == "context"] for i in texts}


def test_varying_next_words_do_not_hide_an_identifier(spark):
    texts = {i: f"please write to user{i}@mail.example {sentence(i, 6)}" for i in range(8)}
    texts |= {20: f"please write to @kim_77 {sentence(99, 6)}", 21: "@kim_77", 22: "order66 was late", 23: "please write to 12"}
    found = discovered(spark, texts)
    assert found.pop(20) == found.pop(21) == ["@kim_77"]
    assert not any(found.values())


def test_texts_without_context_discover_nothing(spark):
    texts = {i: f"user{i}@mail.example" for i in range(6)} | {10: "order66", 11: "chapter7"}
    assert not any(discovered(spark, texts).values())


def test_discovered_identifiers_bring_their_own_patterns(spark):
    # Handles are found after "write to"; only they reveal the pattern "signed by".
    texts = {i: f"please write to user{i}@mail.example {sentence(i, 6)}" for i in range(40)}
    texts |= {100 + i: f"please write to @kim_{i} {sentence(-i - 1, 6)}" for i in range(8)}
    texts |= {200 + i: f"{sentence(i, 4)} was signed by @kim_{i}" for i in range(8)}
    texts |= {300: f"{sentence(7, 4)} was signed by lee#5", 301: f"{sentence(7, 4)} was left by room5"}
    found = discovered(spark, texts)
    assert found[300] == ["lee#5"] and found[301] == []
    assert all(found[base + i] == [f"@kim_{i}"] for base in (100, 200) for i in range(8))


def test_personal_data_of_odd_rows(spark):
    rows = personal_data.personal_spans(odd_documents(spark)).collect()
    assert len(rows) == 10 and all(r.spans == [] for r in rows)
    assert personal_data.personal_spans(no_documents(spark)).count() == 0


def digest(matches: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in matches).encode()).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """The known formats by plain matching, without the guards against long runs."""
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value, digits: all(int(p) <= 255 for p in value.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value, digits: 16 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, valid) in formats.items()
        for m in re.finditer(pattern, text)
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    name = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(name, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_formats_of_the_corpus_equal_plain_matching(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir()}/documents.parquet").collect()}
    personal, secrets = document_personal_data(spark, data_dir()).collect(), document_secrets(spark, data_dir()).collect()
    assert len(personal) == len(secrets) == len(texts)
    assert all(r.base_sha256 == digest(plain_personal_data(texts[r.doc_id])) for r in personal)
    assert all(r.base_sha256 == digest(plain_secrets(texts[r.doc_id])) for r in secrets)


controls = st.sampled_from(["<|end|>", "<|role|>", "[INST]", "</s>", "<<SYS>>", "<", "[", "\\", "|", "s>", "x", "\n"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(controls).map("".join), st.lists(controls).map("".join)), max_size=4))
def test_formatted_messages_read_back_exactly(messages):
    parts = [chat_format.format_message(role, [{"kind": "text", "text": text}]) for role, text in messages]
    assert chat_format.parse("".join(p["formatted"] for p in parts)) == messages


def test_parts_become_placeholders(spark):
    # The turn and its attachments are made up for the test.
    part = {"kind": None, "text": None, "uri": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [
        part | {"kind": "text", "text": "see [INST] "},
        part | {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        part | {"kind": "audio", "uri": "b.wav", "seconds": 2.0},
        part | {"kind": "document", "uri": "c.pdf", "pages": 3},
        part | {"kind": "hologram", "uri": "d"},
        None,
    ]
    rows = spark.createDataFrame([("assistant", parts), (None, None)], f"role string, parts {chat_format.PARTS}")
    first, second = (r.message for r in chat_format.format_messages(rows).collect())
    assert first.formatted[first.loss_start : first.loss_end].startswith("see [\\INST] <|image|><|audio|>")
    assert [(a.kind, a.uri, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 25), ("document", "c.pdf", 1800), ("hologram", "d", 0),
    ]
    assert all(first.formatted[a.position :].startswith("<|") for a in first.attachments)
    assert chat_format.parse(second.formatted) == [("", "")] and second.loss_start == second.loss_end


def test_conversations_read_back(spark):
    messages = spark.read.parquet(f"{data_dir()}/conversations.parquet").select("conv_id", "turn", "role", "text")
    # A conversation made up for the test, with NULLs and a repeated turn.
    made_up = [(-5, None, "user", None), (-5, 1, None, "b"), (-5, 1, None, "b"), (None, 0, "assistant", "</s>")]
    messages = messages.unionByName(spark.createDataFrame(made_up, messages.schema))
    turns = defaultdict(list)
    for r in messages.collect():
        turns[r.conv_id].append((r.turn is None, r.turn or 0, r.role or "", r.text or ""))
    rows = formatted_conversations(messages).collect()
    assert len(rows) == len(turns)
    for r in rows:
        own = sorted(turns[r.conv_id])
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(t[3] for t in own if t[2] == "assistant").encode()).hexdigest()


def level_by_steps(sizes: dict, weights: dict) -> dict:
    """Targets by sharing out again and again what the capped sources leave."""
    targets, left, open_ = {}, float(sum(sizes.values())), dict(weights)
    while open_:
        total = sum(open_.values())
        full = [s for s, w in open_.items() if left * w / total > 3 * sizes[s]]
        if not full:
            return targets | {s: left * w / total for s, w in open_.items()}
        for s in full:
            targets[s] = 3.0 * sizes[s]
            open_.pop(s)
        left = sum(sizes.values()) - sum(targets.values())
    return targets


def test_targets_equal_repeated_sharing(spark):
    sizes = {f"s{i:02}": n for i, n in enumerate([3, 5000, 40, 1, 900, 0, 77, 12, 20000])}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    expected = level_by_steps(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))})
    assert all(abs(found[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in sizes)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, sentence(i, 10 + i % 7), "xx", f"s{i % 3}" if i % 2 else None, 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    plan = mixing.plan_mix(docs).select("source", "mix.*")
    sums = plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sums) == 4 and all(abs(r.taken / r.target - 1) < 0.06 for r in sums)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).collect()[0][0]
    assert mixed.exceptAll(mixing.mix_sources(docs)).count() == 0


def test_every_source_misses_its_target_by_less_than_its_longest_document(spark):
    rows = [(i, sentence(i, 1 + i % 5), "xx", f"s{i % 7}", 0) for i in range(400)]
    rows += [(1000, sentence(1, 900), "xx", "s0", 0), (1001, sentence(2, 50), "xx", "alone", 0), (1002, "", "xx", "empty", 0)]
    made_up = spark.createDataFrame(rows, DOCUMENTS)
    for docs in (made_up, spark.read.parquet(f"{data_dir()}/documents.parquet")):
        for seed in (0, 1, 2):
            mix = mixing.plan_mix(docs, seed=seed).select("source", "mix.*")
            taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
            sources = mix.groupBy("source", "source_size", "target").agg(taken, F.max("size").alias("longest")).collect()
            assert all(abs(r.taken - r.target) <= r.longest for r in sources)


def test_further_copies_equal_a_walk_around_the_circle(spark):
    sizes = [("a", h * 7919 % 1000 << 38, 1 + h % 9) for h in range(300)] + [(None, h << 20, h % 3) for h in range(50)]
    documents_by_hash = spark.createDataFrame(sizes, "source string, hash bigint, size bigint")
    totals = {s: sum(n for t, _, n in sizes if t == s) for s in ("a", None)}
    targets = [(s, totals[s], totals[s] * rate) for s, rate in (("a", 2.7), (None, 0.4))]
    plans = spark.createDataFrame(targets, "source string, size bigint, target double")
    for seed in range(4):
        for plan in mixing.extra_ranges(documents_by_hash, plans, seed).collect():
            own = sorted((h, n) for s, h, n in sizes if s == plan.source)
            begins = spark.range(1).select(mixing._hash(F.lit(plan.source).cast("string"), seed)).collect()[0][0]
            start = begins * plan.size // mixing.HASHES
            at = 0
            for h, n in own:
                expected = (at - start) % plan.size < (plan.rate % 1) * plan.size if at < plan.size else None
                found = (h >= plan.first or h < plan.last) if plan.wraps else plan.first <= h < plan.last
                assert expected is None or found == expected
                at += n


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    plan = mixing.plan_mix(docs).select("text", "mix.*").collect()
    assert len(plan) == 10 and all(0 <= r.copies <= 3 for r in plan)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in plan)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.plan_mix(no_documents(spark)).count() == mixing.mix_sources(no_documents(spark)).count() == 0
    assert document_mix(spark, data_dir()).count() == spark.read.parquet(f"{data_dir()}/documents.parquet").count()


def test_pipeline_stages(spark):
    docs = odd_documents(spark)
    names = [name for name, _ in corpus_pipeline.STAGES]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir("sf0.001"))
        assert result.columns == docs.columns
        kept = sorted(r.doc_id or 0 for r in result.select("doc_id").collect())
        if name == names[1]:
            assert kept == [0, 0, 1, 2, 5, 6, 7]
        assert stage(spark, no_documents(spark), data_dir("sf0.001")).count() == 0


def test_several_texts_under_one_id_are_judged_by_themselves(spark):
    texts = [(1, sentence(1, 60)), (5, sentence(1, 60)), (5, sentence(5, 60)), (5, sentence(5, 60)), (7, sentence(7, 60))]
    kept = corpus_pipeline.keep_one_of_each_class(spark, documents(spark, texts), data_dir("sf0.001"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [texts[0], texts[2], texts[4]]


def test_pipeline_keeps_clean_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dir())
    assert mixed.columns == docs.columns and mixed.count() > 0.5 * docs.count()
    assert mixed.where(F.col("text").rlike("AKIA[A-Z0-9]{14}")).count() == 0
    leaked = spark.read.parquet(f"{data_dir()}/benchmark.parquet").select(F.col("text").alias("item"))
    assert mixed.join(leaked, F.expr("contains(text, item)")).count() == 0
