import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import language, mixing, pieces, tool_calls
from tripflow.llm.fingerprints import fingerprints, within_radius
from tripflow.llm.personal_data import KINDS, personal_spans, redact

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def test_personal_data_equals_brute_force(spark):
    # Made-up identifiers, whole and broken.
    texts = ["a@b.cd@e.fg", "x 1.2.3.4.5.6.7.8 256.1.1.1", "4111111111111111 and 4111-1111-1111-1112", "😀é +49 30 1234567 a@b.co"]
    rng = random.Random(3)
    texts += ["".join(rng.choice("a1@.+- (9%_0é25\n") for _ in range(rng.randrange(80))) for _ in range(500)]
    out = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in out:
        t = texts[r.doc_id]
        expected = [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(FORMS[k], t) if valid(k, m[0])]
        assert [(KINDS[s.kind], s.start, s.end) for s in r.base] == expected


def test_identifiers_are_learned_from_their_context(spark, odd_docs, no_docs):
    # Made-up sentences: addresses follow the same two words, and so does an unknown kind of identifier.
    rows = [(i, f"please write to user{i}@mail.example.com today {i}") for i in range(40)]
    rows += [(100, "please write to user-77-at-mail today"), (101, "the part user-77-x is new")]
    out = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in out}
    assert text[5] == "please write to <EMAIL> today 5"
    assert text[100] == "please write to <EMAIL> today"
    assert text[101] == "the part user-77-x is new"
    assert redact(odd_docs).exceptAll(odd_docs).count() == 0
    assert redact(odd_docs).count() == odd_docs.count()
    assert redact(no_docs).count() == 0


def test_found_identifiers_lead_to_new_patterns(spark):
    # Made-up sentences: account names follow a pattern of addresses, then a pattern of their own.
    rows = [(i, f"please write to user{i}@mail.example.com today") for i in range(600)]
    rows += [(1000 + i, f"please write to account-{i:03} today") for i in range(30)]
    rows += [(2000 + i, f"the bill names account-{i:03} again") for i in range(31)]
    rows += [(3000 + i, f"we counted {100000 + i} cars") for i in range(40)]
    out = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in out}
    assert all(text[i] == "please write to <EMAIL> today" for i in [*range(600), *range(1000, 1030)])
    # The last one is known by the new pattern alone.
    assert all(text[2000 + i] == "the bill names <EMAIL> again" for i in range(31))
    assert all(text[3000 + i] == f"we counted {100000 + i} cars" for i in range(40))


def test_numbers_in_groups_are_learned_whole(spark):
    # Made-up sentences and numbers.
    rows = [(i, f"please write to user{i}@mail.example.com today") for i in range(60)]
    rows += [(100, "please write to 0171 2345678 today"), (101, "please write to 1234 5678 9012 3456 now"), (102, "please write to 12 34 now")]
    out = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in out}
    assert text[100] == "please write to <EMAIL> today"
    assert text[101] == "please write to <EMAIL> now"
    assert text[102] == "please write to 12 34 now"


def test_fingerprints_and_search(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, rng.getrandbits(64) - 2**63, rng.getrandbits(64) - 2**63) for i in range(200)]
    near = []
    for i, high, low in rows[:100]:
        for _ in range(rng.randrange(10)):
            bit = rng.randrange(128)
            high, low = (high ^ (1 << bit) - (2**64 if bit == 63 else 0), low) if bit < 64 else (high, low ^ (1 << bit - 64) - (2**64 if bit == 127 else 0))
        near.append((1000 + i, high, low))
    every = rows + near
    df = spark.createDataFrame(every, "id long, high long, low long")
    apart = lambda a, b: ((a[1] ^ b[1]) & (2**64 - 1)).bit_count() + ((a[2] ^ b[2]) & (2**64 - 1)).bit_count()
    found = within_radius(df.where("id < 100"), df.dropDuplicates(["high", "low"]), 6)
    expected = {(a[1:], b[1:]) for a in rows[:100] for b in every if apart(a, b) <= 6}
    got = [((r.q_high, r.q_low), (r.high, r.low)) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    out = {r.doc_id: (r.high, r.low) for r in fingerprints(odd_docs.where("doc_id is not null"), "text", ["doc_id"]).collect()}
    assert len(out) == 11 and out[9] == out[10] and out[0] == out[1] == (0, 0)


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(200), "abcde"[min(4, i % 9)]) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(df)
    assert sorted(out.collect()) == sorted(mixing.mix(df.repartition(5)).collect())
    for r in out.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert r.target <= 2 * r.source_size and abs(r.taken - r.target) <= 0.02 * r.target
    assert out.where("taken > 2 * size or taken < 0").count() == 0
    total = out.select("source_size", "target").distinct().agg(F.sum("target")).first()[0]
    assert total == pytest.approx(1.5 * sum(len(t) // 2 for _, t, _ in rows))
    assert mixing.mix(no_docs).count() == 0
    assert mixing.mixed(odd_docs).columns == odd_docs.columns


def test_every_stretch_of_a_mix_is_near_the_targets(spark, monkeypatch):
    rows = [(i, "w " * 20, "abc"[i % 3]) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [(r.doc_id, r.source) for r in mixing.mixed(df).collect()]
    # Sources a, b and c weigh 3, 1 and 2; none reaches twice its size before its target.
    want = {"a": 4000, "b": 5000 / 3, "c": 10000 / 3}
    for at in range(0, len(order) - 900, 300):
        seen = Counter(s for _, s in order[at : at + 900])
        assert all(abs(seen[s] / 900 - want[s] / 9000) < 0.02 for s in want)
    monkeypatch.setattr(mixing, "GOLDEN", 2**0.5 - 1)
    other = [(r.doc_id, r.source) for r in mixing.mixed(df).collect()]
    assert other != order and Counter(other) == Counter(order)


def test_repeated_rows_without_words_are_all_in_the_mix(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "one two", None), (2, "one two", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix(df).count() == 4


def test_small_sources_meet_their_targets_in_a_large_mix(spark):
    rows = [(i, "w " * 5000, "large") for i in range(400)]
    rows += [(1000 + i, "w " * 10, "small") for i in range(10)] + [(2000 + i, "w " * 100, "medium") for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(df).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert {r.source_size for r in out} == {100, 1000, 2_000_000}
    assert all(abs(r.taken - r.target) <= 1 for r in out)
    assert mixing.mixed(df).where("source = 'small'").count() == 20


def test_pieces_equal_the_library(spark, odd_docs, no_docs):
    model = pieces.read_model()
    enc = pieces.encoder(model)
    rng = random.Random(7)
    texts = ["".join(rng.choice("ab the\n ▁éi12.,ß日\t<s>") for _ in range(rng.randrange(60))) for _ in range(2000)]
    for t in texts:
        assert np.frombuffer(enc.encode(t), "<u4").tolist() == enc.library.encode(t)
    out = pieces.decode(pieces.encode(odd_docs)).collect()
    assert len(out) == odd_docs.count()
    for r in out:
        assert r.token_ids == enc.library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.decoded == enc.library.decode(r.token_ids)
    assert pieces.encode(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, odd_docs):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.fit(docs.where("doc_id % 2 = 0"))
    out = language.identify(language.document_evidence(docs.where("doc_id % 2 = 1")), model).join(docs, "doc_id")
    right = out.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97
    odd = language.accepted_documents(odd_docs, model)
    assert odd.columns == odd_docs.columns
    assert {0, 1, 2}.isdisjoint(r.doc_id for r in odd.collect())


def test_surroundings_decide_short_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.fit(docs)
    rows = [(1, "la", "h", "fr", "fr"), (2, "la", "h2", "es", "es-MX"), (3, "42", "h", "fr", "fr")]
    out = language.identify(spark.createDataFrame(rows, "id long, text string, host string, suffix string, declared string"), model)
    assert {r.id: r.language for r in out.collect()} == {1: "fr", 2: "es", 3: None}


def test_tool_calls(spark):
    # Made-up calls: a chain, a circle, a missing result and bad arguments.
    schema = {"add": {"x": ("integer", True), "note": ("string", False)}}
    calls = [
        (1, 5, "a", "add", '{"x": 1, "note": "é"}', ["b"]),
        (1, 6, "b", "add", '{"note":"n","x":2}', []),
        (1, 7, "c", "add", '{"x": 3}', ["d"]),
        (1, 8, "d", "add", '{"x": 3}', ["c", "gone"]),
        (2, 1, "e", "add", '{"x": true}', None),
        (2, 2, "f", "add", '{"x": 4}', ["gone"]),
        (2, 3, "g", "sub", "{}", []),
        (None, None, None, None, None, None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(x, f"r{x}") for x in "abcdeg"] + [(None, "x")], "call_id string, content string")
    out = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, {"add": schema["add"]}).collect()}
    assert out["a"].json == '{"arguments":{"note":"é","x":1},"id":"a","name":"add","result":"ra"}'
    assert (out["b"].position, out["a"].position) == (1, 2)
    assert {k: r.status for k, r in out.items()} == {
        "a": "ok", "b": "ok", "c": "circular", "d": "circular", "e": "x is no integer", "f": "no result", "g": "unknown tool", None: "unknown tool",
    }
    assert tool_calls.link_tool_calls(calls.where("false"), results, schema).count() == 0
