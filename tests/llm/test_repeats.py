import random
import re
from collections import Counter

import numpy as np

from tripflow.llm.repeats import remove_repeats
from tripflow.llm.suffixes import repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts(rng, n=60):
    """Random words with shared passages and copies."""
    passage = [f"p{i}" for i in range(80)]
    texts = []
    for i in range(n):
        own = [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(rng.randrange(150))]
        at = rng.randrange(len(own) + 1)
        cut = rng.randrange(20, 80)
        texts.append(" ".join(own[:at] + (passage[:cut] if i % 3 == 0 else []) + own[at:]))
    return texts + texts[:5]


def test_removal_equals_brute_force(spark):
    texts, length = made_up_texts(random.Random(1)), 12
    count = Counter(tuple(w[i : i + length]) for w in map(words, texts) for i in range(len(w) - length + 1))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in remove_repeats(df, length=length).collect():
        w, gone = words(row.text), set()
        for i in range(len(w) - length + 1):
            if count[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_removal_of_odd_rows(odd_docs, no_docs):
    out = remove_repeats(odd_docs, length=4).collect()
    assert len(out) == odd_docs.count()
    by_id = {r.doc_id: r for r in out if r.doc_id is not None}
    assert (by_id[0].n_words, by_id[0].kept_text) == (0, "")
    assert by_id[4].n_removed == 0 and by_id[8].n_removed == 6000
    assert remove_repeats(no_docs).count() == 0


def test_every_repeated_passage_is_found(spark, odd_docs, no_docs):
    texts = made_up_texts(random.Random(2))
    count = Counter(tuple(w[i : i + 50]) for w in map(words, texts) for i in range(len(w) - 49))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: np.zeros(1000, bool) for i in range(len(texts))}
    for r in repeated_passages(df).collect():
        assert r.end - r.start >= 50
        found[r.doc_id][r.start : r.end] = True
    for i, w in enumerate(map(words, texts)):
        for k in range(len(w) - 49):
            if count[tuple(w[k : k + 50])] > 1:
                assert found[i][k : k + 50].all()
    assert {r.doc_id for r in repeated_passages(odd_docs).collect()} == {8}
    assert repeated_passages(no_docs).count() == 0


def test_passages_do_not_depend_on_how_texts_are_dealt(spark):
    rng = random.Random(3)
    line = [f"line{i}" for i in range(70)]  # a made-up line that every text holds, half of them with the same words around it
    around = [[rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(60)] for _ in range(40)]
    texts = [" ".join((a := around[i if i % 2 else 0])[:30] + line + a[30:]) for i in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    together = sorted(repeated_passages(df.coalesce(1)).collect())
    assert together == sorted(repeated_passages(df.repartition(20)).collect())
    assert [(r.start, r.end) for r in together] == [(30, 100) if i % 2 else (0, 130) for i in range(40)]
