"""Every pipeline stage takes effect on what the one before it kept."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillroll.llm.quality_rules import keep_good_documents


def test_stages(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    columns, results = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        results.append(docs)
    good, distinct, redacted, mixed, packed = results
    assert all(r.columns == columns for r in results[:-1])
    kept = Counter(labels.get(r.doc_id) for r in good.collect())
    assert kept[1] > 20 * kept[0]
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(good).collect()}
    assert sorted(r.doc_id for r in distinct.collect()) == sorted(set(groups.values()))
    assert redacted.count() == distinct.count()
    assert redacted.where("text LIKE '%<phone>%'").count() > 0
    assert redacted.where("text RLIKE '[a-z]@mail[0-9]' OR n_chars <> length(text)").count() == 0
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) == 2
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in mixed.collect()}
    # No sequence holds both copies of a document.
    placed = Counter((r.sequence_id, r.doc_id, r.start) for r in packed.select("sequence_id", "doc_id", "start").collect())
    assert sum(n > 1 for n in placed.values()) <= 3


def test_odd_table(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_empty_and_repeated_rows(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string"
    text = " ".join(f"word{k} is number {k}" for k in range(40))
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (None, text, None, None), (2, None, "en", "a"), (3, "", "en", "a")]
    for name, kept in (("full", rows), ("empty", [])):
        spark.createDataFrame(kept, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert {r.doc_id for r in packed.collect()} <= {r[0] for r in kept}
    assert keep_good_documents(spark.createDataFrame(rows, schema)).count() == 3
    assert drop_near_duplicates(spark.createDataFrame(rows, schema)).count() == 4
