"""Made-up documents for the tests: random words, with copies, edits and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, node bigint, root bigint, key string, block int, size int, number int, line int"


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Invented words in lines of about twelve."""
    parts = []
    for i in range(words):
        parts.append(f"w{rng.randrange(vocabulary):x}")
        parts.append("\n" if i % 12 == 11 else " ")
    return "".join(parts).strip()


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(seed: int = 1) -> list[tuple[int, str | None]]:
    """Some 150 documents: plain, equal, edited, sharing passages, and odd ones."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.choice((8, 40, 120, 300))) for _ in range(60)]
    passage = prose(rng, 90)
    texts: list[str | None] = [*plain, *rng.choices(plain[:10], k=25)]
    texts += [edited(rng, rng.choice(plain[10:16]), rng.randrange(1, 6)) for _ in range(40)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(8)]
    texts += [None, None, "", "", " ", "\n\n", "One", "one", "one two three", "é ü ß " * 30, "a" * 400, "b" * 49, "b" * 49]
    texts += ["a a a a a a a " * 40, "ONE two\tthree\x0bfour five six \x00 seven", prose(rng, 4000), "x\r\ny\r\n" * 30, "hello <|endoftext|> world<|endoftext|>"]
    rng.shuffle(texts)
    ids = rng.sample(range(10**6), len(texts))
    return list(zip(ids, texts, strict=True))


def frame(spark, rows: list[tuple[int, str | None]]):
    """The documents as a table with more columns, some named like the operators' own."""
    return spark.createDataFrame([(i, t, 1, 1, "k", 1, 1, 1, 1) for i, t in rows], SCHEMA).repartition(3)
