import random
import re
from collections import Counter

import pytest

from walletflow.llm import collocations as module
from walletflow.llm.collocations import collocations


def texts():
    """Made-up texts with set phrases, hot words, repeated rows and odd ones."""
    rng = random.Random(8)
    phrases = ["New York", "of the", "once upon a time", "in spite of", "a a a a a", "state of the art", "été indien"]
    rows = []
    for _ in range(150):
        words = [rng.choice(phrases) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(120))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    return rows + rows[:20] + [(None, "en"), ("", None), (" ", "xx"), ("one", "xx"), ("!?", "en")]


def brute_force(rows, least, percent, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    found = []
    for lang, own in counts.items():
        candidates = [p for p, a in own.items() if len(p) > 1 and a >= least]
        inside = Counter()
        for p in candidates:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], own[p])
        ranked = []
        for p in candidates:
            a = own[p]
            if 100 * inside[p] >= percent * a:
                continue
            score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, top, filter_bits", [(5, 2000, 1 << 26), (3, 7, 1 << 15), (1, 50, 1 << 20)])
def test_phrases_equal_plain_counting(spark, monkeypatch, least, top, filter_bits):
    monkeypatch.setattr(module, "FILTER_BITS", filter_bits)
    rows = texts()
    frame = spark.createDataFrame([(t, n, 1, 1, "k") for t, n in rows], "text string, lang string, n int, w1 int, word string")
    found = collocations(frame.repartition(4), least=least, top=top).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least, 80, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
