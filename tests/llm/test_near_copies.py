import random
import re

import numpy as np
import pytest

from tripflow.llm import near_copies
from tripflow.llm.near_copies import dart_sketch, near_copy_classes, without_near_copies
from tripflow.llm.near_vectors import near_vectors
from tripflow.llm.words import mix


def test_sketches_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    element = mix(np.arange(400, dtype=np.uint64))
    a, b = rng.uniform(0.1, 3, 400), rng.uniform(0.1, 3, 400)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    owner = np.repeat([0, 1], 400)
    sketch = dart_sketch(np.tile(element, 2), owner, 2, np.concatenate([a, b]), size=2000)
    assert abs((sketch[0] == sketch[1]).mean() - exact) < 0.05


def shingles(text):
    w = re.findall(r"\S+", text or "")
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("part", [near_copies.GROUP_PART, 3])
def test_classes_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(near_copies, "GROUP_PART", part)
    monkeypatch.setattr(near_copies, "SHARED", min(part - 3, near_copies.SHARED))
    rng = random.Random(5)
    texts = []
    for _ in range(12):  # made-up texts, each with edited copies
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30, 300))]
        for _ in range(rng.randrange(1, 25)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if label[i] != label[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    out = near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in out} == dict(enumerate(label))
    assert all(r.kept == (r.doc_id == r.class_id) for r in out)


def test_copies_edited_in_different_places_stay_with_their_original(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(600)]  # a made-up text; its copies are more like it than like each other
    texts = [" ".join(base)]
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(0, 600, 6), 10):
            copy[at + rng.randrange(2)] = f"edit{i}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    assert all(len(sets[0] & s) >= 0.8 * len(sets[0] | s) for s in sets)
    assert sum(len(sets[1] & s) >= 0.8 * len(sets[1] | s) for s in sets) < 10
    out = near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.class_id for r in out} == {0}


def test_odd_rows(odd_docs, no_docs):
    out = near_copy_classes(odd_docs).collect()
    assert len(out) == odd_docs.count()
    assert {r.doc_id: r.class_id for r in out if r.doc_id is not None} == {i: 9 if i == 10 else i for i in range(11)}
    left = without_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == list(range(10))
    assert near_copy_classes(no_docs).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 64))
    vectors = np.concatenate([base, *[base[:20] + rng.normal(0, s, (20, 64)) for s in (0.02, 0.1, 0.14, 0.16)]])
    vectors = vectors.astype(np.float32)
    vectors[40] = vectors[3]
    labels = [i % 3 for i in range(len(vectors))]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)] + [(2000, vectors[0].tolist(), None)]
    out = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in out}
    assert len(out) == len(rows)
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
