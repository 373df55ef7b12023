import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.made_up import documents, frame, prose
from walletflow.llm import quality
from walletflow.llm import text as tx
from walletflow.llm.quality import quality_verdicts


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(words) < 1000 else set()
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark):
    rows = documents(6) + [(-1, "a | b $ c\n" * 20 + "d\n\n \nd"), (-2, "é ü #x " * 60)]
    labels = spark.createDataFrame([(None, None, None), (5, 1, 0)], "doc_id bigint, quality int, toxic int")
    found = {r["doc_id"]: r for r in quality_verdicts(frame(spark, rows), labels).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        assert tuple(found[doc_id])[1:7] == measures(text), text
        assert not (found[doc_id]["base_failed"] and found[doc_id]["kept"])


def test_foreign_text_is_rejected_and_clean_text_kept(spark):
    """Held-out accuracy on made-up clean prose, and prose with words that trusted text never has."""
    rng = random.Random(7)
    clean = [(i, prose(rng, 200, 500)) for i in range(600)]
    foreign = [(1000 + i, " ".join(w if k % 5 else "zzz" for k, w in enumerate(prose(rng, 200, 500).split()))) for i in range(200)]
    labels = [(i, 1, 0) for i in range(300)] + [(1000 + i, 0, 1) for i in range(20)]
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    kept = {r["doc_id"] for r in quality_verdicts(frame(spark, clean + foreign), table).collect() if r["kept"]}
    assert sum(i in kept for i in range(300, 600)) >= 290
    assert not any(i in kept for i, _ in foreign)


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality_verdicts(frame(spark, documents()).limit(0), labels).count() == 0


def test_all_trusted_documents_are_used(spark, monkeypatch):
    taught, whole = [], quality.log_ratios
    monkeypatch.setattr(quality, "log_ratios", lambda docs: taught.append(docs.where("trusted").count()) or whole(docs))
    docs = spark.range(50_000).selectExpr("id AS doc_id", "'too short' AS text")
    assert quality_verdicts(docs, docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")).count() == 50_000
    assert taught == [50_000]


def test_a_trusted_document_is_measured_as_if_it_had_not_taught_the_model(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 300)) for i in range(40)]
    docs = frame(spark, rows)
    ratios, target = quality.log_ratios(docs.selectExpr("text", "doc_id < 20 AS trusted"))
    _, others = quality.log_ratios(docs.selectExpr("text", "doc_id BETWEEN 1 AND 19 AS trusted"))
    found = quality.measure(tx.texts_of(pa.array([rows[0][1]])), ratios, target)
    shifted = ratios + np.log((others + quality.PRIOR) / (target + quality.PRIOR))
    expected = quality.measure(tx.texts_of(pa.array([rows[0][1]])), shifted, others)
    assert np.isclose(found["unseen_log_ratio"][0], expected["log_ratio"][0])
    assert found["unseen_foreign_share"][0] == expected["foreign_share"][0]
    assert found["unseen_log_ratio"][0] < found["log_ratio"][0]


def test_trusted_ids_are_not_sent_to_every_task(spark, monkeypatch):
    plans, whole = [], quality.log_ratios
    monkeypatch.setattr(quality, "log_ratios", lambda docs: plans.append(docs._jdf.queryExecution().toString()) or whole(docs))
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    quality_verdicts(frame(spark, documents(3)), labels)
    assert "Join" in plans[0] and "Broadcast" not in plans[0]
