import random

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.llm.made_up import documents, frame
from walletflow.llm import line_dedup
from walletflow.llm.line_dedup import alike, all_alike, dedup_lines, edit_similarity, lines_that_meet, signed_lines, sim_hashes
from walletflow.llm.text import mix


def test_one_occurrence_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    near = long.replace("word30", "other")
    rows = [
        (1, f"First own line here.\n{long}\nok"),
        (2, f"{near}\nSecond own line here, longer.\nok"),
        (3, "FIRST own line here!\r\n\nthird text stands alone"),
        (4, None),
        (5, ""),
        (6, "a b c\na b c\n"),
        (7, "\n \n"),
    ]
    found = {r["doc_id"]: r for r in dedup_lines(frame(spark, rows)).collect()}
    assert {i: (r["text"], r["removed_lines"]) for i, r in found.items()} == {
        1: (rows[0][1], 0),
        2: ("Second own line here, longer.\nok", 1),
        3: ("\nthird text stands alone", 1),
        4: (None, 0),
        5: ("", 0),
        6: ("a b c\n", 1),
        7: ("\n \n", 0),
    }
    assert found[1]["key"] == "k" and found[1]["line"] == 1


def test_edit_similarity_equals_the_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(80):
        a, b = (rng.integers(0, 3, rng.integers(1, 12)) for _ in range(2))
        d = np.add.outer(np.arange(len(a) + 1), np.arange(len(b) + 1))
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        assert edit_similarity(a, b) == 1 - d[-1, -1] / max(len(a), len(b), 1)
        assert all(alike(a, b, s) == (edit_similarity(a, b) >= s) for s in (0.3, 0.5, 0.8, 1.0))


def test_many_pairs_are_judged_like_single_ones():
    rng = np.random.default_rng(3)
    a, b = ([rng.integers(0, 3, rng.integers(3, 7), dtype=np.uint32) for _ in range(200)] for _ in range(2))
    for similarity in (0.5, 0.8, 1.0):
        found = all_alike(*(pd.Series([x.tobytes() for x in side]) for side in (a, b)), similarity)
        assert found.tolist() == [edit_similarity(x, y) >= similarity for x, y in zip(a, b, strict=True)]


def test_sim_hash_bits_are_the_majority_of_the_words():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 1300, dtype=np.uint64)
    first, last = np.array([0, 3, 258, 514, 520]), np.array([3, 258, 514, 520, 1300])
    found = sim_hashes(hashes, first, last)
    for line, (a, b) in enumerate(zip(first, last, strict=True)):
        for half in range(2):
            words = [int.from_bytes(w.tobytes(), "big") for w in mix(hashes[a:b], half + 1)]
            bits = [2 * sum(w >> i & 1 for w in words) > b - a for i in range(63)]
            assert found[line, half] == sum(1 << i for i, bit in enumerate(bits) if bit)


def test_exact_repeats_in_many_documents(spark):
    rows = documents(10)
    found = {r["doc_id"]: r["text"] for r in dedup_lines(frame(spark, rows), similarity=1.0).collect()}
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        lines = []
        for line in (text or "").split("\n"):
            key = tuple("".join(c.lower() if c.isalnum() or ord(c) > 127 else " " for c in line).split())
            if len(key) < 3 or key not in seen:
                lines.append(line)
            seen.add(key)
        expected[doc_id] = None if text is None else "\n".join(lines)
    assert found == expected


def test_most_near_duplicates_are_found(spark):
    """Pairs at exactly 80 %: words replaced, left out or put in, in lines of 5 to 40 words."""
    rng = random.Random(5)
    rows, pairs = [], 0
    for words in (5, 10, 15, 20, 40):
        for _ in range(300):
            line = [f"{rng.choice('abcdef')}{rng.randrange(2000):x}" for _ in range(words)]
            copy = list(line)
            for at in sorted(rng.sample(range(words), words // 5), reverse=True):
                copy[at : at + 1] = rng.choice(([f"new{rng.randrange(10**6)}"], []))
            rows += [(2 * pairs, " ".join(line)), (2 * pairs + 1, " ".join(copy))]
            pairs += 1
    found = {r["doc_id"]: r["removed_lines"] for r in dedup_lines(frame(spark, rows)).collect()}
    assert not any(found[2 * i] for i in range(pairs))
    for size in range(5):
        assert sum(found[2 * i + 1] for i in range(300 * size, 300 * size + 300)) >= 255
    assert sum(found.values()) >= 0.9 * pairs


def test_lines_unlike_their_leader_still_find_each_other(spark):
    """Two lines that differ in one word, and one that is just under 80 % like both."""
    rng = random.Random(6)
    rows = []
    for group in range(100):
        line = [f"common{group}x{i}" for i in range(20)]
        far, near = list(line), list(line)
        for at in rng.sample(range(20), 5):
            far[at] = f"other{rng.randrange(10**6)}"
        near[0] = f"near{group}"
        rows += [(3 * group + i, " ".join(text)) for i, text in enumerate((line, near, far))]
    found = {r["doc_id"]: r["removed_lines"] for r in dedup_lines(frame(spark, rows)).collect()}
    assert sum(found[3 * i + 1] for i in range(100)) >= 97


def test_only_lines_that_share_a_run_are_sent_to_be_compared(spark):
    """Made-up lines: 200 that have no word in common, and three that differ in their last word."""
    rows = [(i, " ".join(f"own{i}x{j}" for j in range(12))) for i in range(200)]
    assert lines_that_meet(*signed_lines(frame(spark, rows))).count() == 0
    near = [(300 + i, " ".join([*(f"common{j}" for j in range(12)), f"end{i}"])) for i in range(3)]
    found = lines_that_meet(*signed_lines(frame(spark, rows + near)))
    nodes = found.select("key").union(found.where("leader IS NOT NULL").select("leader"))
    assert nodes.distinct().count() == 3


def test_line_places_are_kept_in_twelve_bytes_each():
    texts = ["one own line here\nok\nanother own line there", None, "", "short", "One own line, here!"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [7, 8, 9, 10, 3], "text": texts})
    packed = list(line_dedup._packed_occurrences(iter([batch])))
    assert [(r["doc_id"], len(r["lines"])) for b in packed for r in b.to_pylist()] == [(7, 24), (3, 12)]
    found = [tuple(r.values()) for b in line_dedup._occurrences(iter(packed)) for r in b.to_pylist()]
    assert [f[:2] for f in found] == [(7, 0), (7, 2), (3, 0)] and found[0][2] == found[2][2] != found[1][2]


def test_lines_are_compared_with_their_leader_and_then_with_each_other():
    words = np.arange(40, dtype=np.uint32).reshape(4, 10)
    words[1, :9] = words[0, :9]
    words[3, :9] = words[2, :9]
    columns = {"key": [5, 6, 7, 8], "leader": [5] * 4, "sim_a": [0] * 4, "sim_b": [0] * 4, "words": [w.tobytes() for w in words]}
    found = line_dedup._alike_among(pa.table(columns), 0.8)
    assert found.to_pydict() == {"key": [6, 8], "leader": [5, 7]}


def test_empty_table(spark):
    assert dedup_lines(frame(spark, documents()).limit(0)).count() == 0
