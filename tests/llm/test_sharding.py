import zlib
from collections import Counter, defaultdict

from tests.llm.made_up import documents, frame
from walletflow.llm.sharding import balanced_shards


def test_even_shards_that_keep_equal_texts_together(spark):
    rows = documents(3)
    found = balanced_shards(frame(spark, rows), shards=5).collect()
    texts = dict(rows)
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
    counts = Counter(r["shard"] for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(5))
    slots = defaultdict(list)
    groups = defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        groups[texts[r["doc_id"]] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in groups.values())


def test_group_larger_than_a_shard_and_empty_table(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(90)]
    counts = Counter(r["shard"] for r in balanced_shards(frame(spark, rows), shards=10).collect())
    assert sorted(counts.values()) == [9] * 10
    assert balanced_shards(frame(spark, rows).limit(0)).count() == 0


def test_pairs_stay_together_beside_a_group_larger_than_a_shard(spark):
    texts = ["same"] * 600 + [f"pair {i % 150}" for i in range(300)] + [f"own {i}" for i in range(900)]
    rows = [(i * 7919 % 1800, t) for i, t in enumerate(texts)]
    found = balanced_shards(frame(spark, rows), shards=10).collect()
    texts_of, places = dict(rows), defaultdict(Counter)
    for r in found:
        places[texts_of[r["doc_id"]]][r["shard"]] += 1
    assert sorted(Counter(r["shard"] for r in found).values()) == [180] * 10
    assert sum(len(p) > 1 for t, p in places.items() if t.startswith("pair")) == 0
    assert max(places["same"].values()) > 120
