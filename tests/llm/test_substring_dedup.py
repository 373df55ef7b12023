import hashlib

import numpy as np

from tests.llm.made_up import documents, frame
from walletflow.llm import blocks, substring_dedup


def expected(rows):
    data = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(data):
        for at in range(len(data[i]) - 49):
            first.setdefault(data[i][at : at + 50], i)
    for i, text in data.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\x01" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        yield i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept


def test_removals_equal_a_search_of_every_string(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    rows = documents(2)
    twice = " ".join(f"twice{i}" for i in range(40))
    rows += [(-3, twice[:70]), (-2, f"{twice} and {twice} and {twice}"), (-1, twice[9:]), (-4, twice[150:230])]
    found = substring_dedup.remove_repeated_substrings(frame(spark, rows)).collect()
    assert sorted((*r[:5], bytes(r[5])) for r in found) == sorted(expected(rows))


def test_text_that_only_has_whole_copies_is_not_sorted(monkeypatch):
    sorted_bytes = []
    sort = substring_dedup.first_owners
    monkeypatch.setattr(substring_dedup, "first_owners", lambda data, *rest: sorted_bytes.append(len(data)) or sort(data, *rest))
    rng = np.random.default_rng(5)
    copied, shared = (rng.integers(97, 123, size).astype(np.uint8) for size in (90, 60))
    longer = np.concatenate([shared, rng.integers(97, 123, 5).astype(np.uint8)])
    pieces = [copied] * 30 + [shared, longer]
    sizes = np.array([len(p) for p in pieces])
    anchors = np.array([1] * 30 + [2, 2], np.uint32)
    found = substring_dedup.repeated_windows(np.concatenate(pieces), sizes, np.arange(32), anchors)
    expected = [(p, n) for p in range(1, 30) for n in range(41)] + [(31, n) for n in range(11)]
    assert sorted(zip(*(f.tolist() for f in found), strict=True)) == expected
    assert sorted_bytes == [60 + 65]


def test_empty_table(spark):
    assert substring_dedup.remove_repeated_substrings(frame(spark, documents()).limit(0)).count() == 0
