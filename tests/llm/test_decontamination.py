import random

import numpy as np

from tests.llm.made_up import documents, edited, frame, prose
from walletflow.llm import decontamination


def test_copies_and_edited_copies_are_found_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randrange(20, 60), 10**6)) for i in range(12)]
    items += [(50, None), (51, ""), (52, "too short"), (53, items[3][1])]
    rows = documents(9)
    rows += [(-1, f"{prose(rng, 50)} {items[0][1]} {prose(rng, 50)}"), (-2, items[1][1].upper().replace(" ", ", "))]
    rows += [(-3, f"{prose(rng, 500)} {edited(rng, items[2][1], 2)}"), (-4, items[3][1])]
    rows += [(-5, " ".join(items[4][1].split()[:8]) + " " + prose(rng, 60))]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, doc_id string")
    found = decontamination.contaminated_passages(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(-1, 0), (-2, 1), (-3, 2), (-4, 3), (-4, 53)}
    whole = next(r for r in found if r["doc_id"] == -1)
    assert (whole["score"], whole["first_word"]) == (1.0, 50)
    assert whole["last_word"] == 49 + len(items[0][1].split())


def test_edited_copies_are_found_as_by_aligning_everything(spark):
    rng = random.Random(21)
    items = [(i, prose(rng, 15 + i % 46, 10**6).split()) for i in range(120)]
    rows, expected = [], set()
    for i, words in items:
        share = (0.05, 0.1, 0.15, 0.2)[i % 4]
        copy = list(words)
        for at in rng.sample(range(len(words)), round(share * len(words))):
            copy[at] = f"other{rng.randrange(10**6)}"
        rows.append((i, " ".join([prose(rng, 30), *copy, prose(rng, 30)])))
        rows.append((1000 + i, " ".join(words)))  # a whole copy elsewhere makes the seeds that are left the common ones
        seeds = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        numbers = {w: n for n, w in enumerate({*words, *copy})}
        score, _ = decontamination.alignment(*(np.array([numbers[w] for w in side]) for side in (words, copy)))
        if score >= 0.6 * len(words) and any(tuple(copy[k : k + 5]) in seeds for k in range(len(copy) - 4)):
            expected.add((i, i))
    assert len(expected) > 90
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id bigint, text string")
    found = decontamination.contaminated_passages(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected | {(1000 + i, i) for i, _ in items}


def test_short_items_are_found_whole(spark):
    rows = [(1, "The Capital of Mongolia, of course"), (2, "capital of the country"), (3, "one two three four"), (4, None)]
    items = [(7, "capital of Mongolia?"), (8, "one two three four"), (9, "of"), (10, None), (11, "Capital of Mongolia")]
    for id_type in ("int", "bigint", "string"):
        benchmark = spark.createDataFrame(items, "item_id bigint, text string").selectExpr(f"CAST(item_id AS {id_type}) item_id", "text")
        found = decontamination.contaminated_passages(frame(spark, rows), benchmark)
        assert found.schema["item_id"].dataType == benchmark.schema["item_id"].dataType
        places = {(r["doc_id"], int(r["item_id"]), r["score"], r["first_word"], r["last_word"]) for r in found.collect()}
        assert places == {(1, 7, 1.0, 1, 3), (1, 11, 1.0, 1, 3), (3, 8, 1.0, 0, 3)}


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (rng.integers(0, 4, rng.integers(1, 15)) for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                step = 1 if a[i - 1] == b[j - 1] else -1
                h[i, j] = max(0, h[i - 1, j - 1] + step, h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontamination.alignment(a, b)[0] == h.max()


def test_empty_tables(spark):
    docs, items = frame(spark, documents()), spark.createDataFrame([(1, "a b c d e f")], "item_id bigint, text string")
    assert decontamination.contaminated_passages(docs.limit(0), items).count() == 0
    assert decontamination.contaminated_passages(docs, items.limit(0)).count() == 0
