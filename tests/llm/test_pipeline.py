"""The corpus pipeline over made-up documents: copies, personal data, nulls, empty texts and repeated rows."""

import random

import corpus_pipeline

WORDS = {
    "en": "the of and to in that was he for it with as his on be at by had not are but from or have an they which one you were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie".split(),
}


def test_pipeline_keeps_one_of_each_text_with_a_language(spark, scratch_dir):
    rng = random.Random(9)
    rows = []
    for i in range(120):
        lang = rng.choice(list(WORDS))
        rows.append([i, " ".join(rng.choice(WORDS[lang]) for _ in range(60)), lang, f"s{i % 2}"])
    rows[7][1] = rows[3][1]  # a copy
    rows[9][1] += " write to jane@example.org"
    rows += [[120, None, "en", "s0"], [121, "", None, None], [122, "12 345 !", "de", None], [None, None, None, None], list(rows[5])]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {r.doc_id: r.text for r in out}
    assert set(texts) <= set(range(120)) - {7} and len(texts) > 110
    assert "jane@example.org" not in texts[9]
    assert all(r.decoded == r.text and r.token_ids for r in out)


def test_pipeline_of_no_documents_is_empty(spark, scratch_dir, no_docs):
    no_docs.drop("N_Words").write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
