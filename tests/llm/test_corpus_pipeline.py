"""The pipeline over small made-up tables: every stage's decisions take effect and clean documents stay."""

import os
import random

import pytest


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pipeline(spark, scratch):
    import corpus_pipeline

    rng = random.Random(1)

    def prose(i: int) -> str:
        return "\n".join(" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(5000)}{i}" for _ in range(12)) for _ in range(6))

    licence = "This long licence line stands at the end of many of the documents."
    clean = {i: prose(i) for i in range(40)}
    rows = list(clean.items()) + [(100 + i, f"{prose(100 + i)}\n{licence}") for i in range(8)]
    rows += [(200, clean[3] + " more"), (201, clean[3]), (300, "too short"), (301, None), (302, "buy now " * 100)]
    spark.createDataFrame([(i, x, "en", "web", len(x or "")) for i, x in rows], (
        "doc_id long, text string, lang string, source string, n_chars long")).write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/corpus/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/corpus/documents.parquet")
    columns = docs.columns
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{scratch}/corpus")
        assert docs.columns == columns, name
        seen.append({x.doc_id: x.text for x in docs.collect()})
    judged, deduplicated, apart, mixed = seen
    assert set(clean) <= set(judged) and not {300, 301, 302} & set(judged)
    assert sum(licence in x for x in judged.values()) == 8 and sum(licence in x for x in deduplicated.values()) == 1
    assert set(clean) <= set(apart) and not {200, 201} & set(apart) and mixed == apart
    found = corpus_pipeline.run(spark, f"{scratch}/corpus")
    assert {x.doc_id for x in found.collect()} == set(mixed)
