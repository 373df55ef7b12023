import re

from tests.llm.made_up import documents, frame
from walletflow.llm import near_dedup


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 3)
    rows = documents()
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(frame(spark, documents()).limit(0)).count() == 0
