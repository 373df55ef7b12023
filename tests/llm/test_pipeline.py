import random

import corpus_pipeline
from tests.llm.made_up import documents, prose
from walletflow.llm import quality

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    clean = [(i, prose(rng, 200)) for i in range(80)]
    leak = prose(rng, 40)
    rows = clean + [(100, clean[0][1]), (101, f"{prose(rng, 90)} {leak}"), (102, "too short")]
    rows += [(1000 + i, t) for i, t in documents(13)]
    spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert not packed & {100, 101, 102}
    assert len(packed & set(range(80))) >= 78


def test_documents_that_are_80_percent_alike_count_as_near_duplicates(spark, tmp_path):
    rng = random.Random(15)
    rows = []
    for i in range(10):
        words = prose(rng, 200, 10**6).split()
        # 196 runs of five words each; replacing the last 20 words leaves 176 of 216 in common, 81 %
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-20] + prose(rng, 20, 10**6).split()))]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.near_dedup(spark, docs, str(tmp_path)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(0, 20, 2))


def test_the_quality_stage_learns_from_all_trusted_documents(spark, tmp_path, monkeypatch):
    taught, whole = [], quality.log_ratios
    monkeypatch.setattr(quality, "log_ratios", lambda docs: taught.append(docs.where("trusted").count()) or whole(docs))
    docs = spark.range(50_000).selectExpr("id AS doc_id", "'too short' AS text")
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.quality_rules(spark, docs, str(tmp_path)).count() == 0
    assert taught == [50_000]
