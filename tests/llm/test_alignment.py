"""Linked tokens of two tokenizers against brute force over whole texts."""

import collections
import hashlib
import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tripflow.llm import alignment

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def token_ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def brute_force(texts):
    """The scored row of each text, and how often each pair of ids is linked."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, groups, sizes = [], [], []
    for text in texts:
        links.append([]), groups.append([]), sizes.append((0, 0))
        if not text:
            continue
        raw = (" " + text).encode()
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        # The library gives the characters of a token; a byte of a longer character has its whole range.
        a_bytes = [bytes(alignment._byte_of_character()[c] for c in t) for t in a.tokens]
        b_text = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(t[3:5], 16)]) if second.is_byte(i) else t.replace("▁", " ").encode() for i, t in zip(b, b_text)]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            continue
        ae, be = token_ends(a_bytes), token_ends(b_bytes)
        for i, x in enumerate(a.ids):
            for j, y in enumerate(b):
                if max(ae[i] - len(a_bytes[i]), be[j] - len(b_bytes[j])) < min(ae[i], be[j]):
                    links[-1].append((x, y))
        start = 0
        for cut in sorted(set(ae) & set(be)):
            inside = [[str(x) for x, e in zip(ids, ends) if start < e <= cut] for ids, ends in ((a.ids, ae), (b, be))]
            groups[-1].append("|".join(",".join(x) for x in inside))
            start = cut
        sizes[-1] = len(a.ids), len(b)
    count = collections.Counter(p for own in links for p in own)
    highest = collections.Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    rows = []
    for own, group, size in zip(links, groups, sizes):
        digest = hashlib.sha256(";".join(group).encode()).hexdigest() if group else ""
        rows.append((*size, len(group), len(own), sum(count[p] == highest[p[1]] for p in own), sum(count[p] for p in own), digest))
    return rows, count, highest


def test_linked_tokens_equal_brute_force(spark, monkeypatch):
    # Made-up texts; some hold the strings of special tokens, one a character that the second tokenizer changes.
    rng = random.Random(5)
    odd = [
        None, "", " ", "\n", "  two  spaces  ", "tab\t x\r\n\r\n  y", "<|endoftext|> </s><s> <0x0A>", "▁ changed", "é 日本語 😀 \x00 a",
        "x" * 400, "same row", "same row", "it's we'll 12345 67, ok? end 　 x", "\x1c y \x85 z",
    ]
    letters = "abcdeé ,.\n 12日😀"
    texts = odd + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    monkeypatch.setattr(alignment, "RUNS_PER_TASK", 2)
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, N_A int").repartition(7)
    scored, pairs = alignment.align_tokenizers(df)
    assert scored.columns == ["doc_id", *COLUMNS]
    rows, count, highest = brute_force(texts)
    got = {r[0]: tuple(r)[1:] for r in scored.collect()}
    assert len(got) == len(texts)
    assert [got[i] for i in range(len(texts))] == rows
    assert {(r.a, r.b): (r.links, r.best) for r in pairs.collect()} == {p: (n, n == highest[p[1]]) for p, n in count.items()}


def test_no_texts_give_no_rows(spark, no_docs, odd_docs):
    assert [x.count() for x in alignment.align_tokenizers(no_docs)] == [0, 0]
    assert alignment.align_tokenizers(odd_docs)[0].count() == odd_docs.count()


def test_merge_adds_equal_keys_of_many_runs():
    rng = np.random.default_rng(1)
    runs = []
    for n in (0, 1, 9000, 20_000, 5000):
        keys = np.unique(rng.integers(0, 30_000, n).astype(np.uint64))
        runs.append((keys, rng.integers(1, 9, len(keys))))
    expected = collections.Counter()
    for keys, counts in runs:
        for k, c in zip(keys.tolist(), counts.tolist()):
            expected[k] += c
    keys, counts = alignment.merge(runs)
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(expected.items())
