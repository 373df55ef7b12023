import hashlib
import math
import random

import pytest
from walletflow.llm.clustering import centroid_clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, id int"


def vectors(count, width):
    """Made-up vectors in loose groups, with repeated rows, ties and rows that don't count."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]) for i in range(count)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)] + rows[:3]
    odd = [None, [], [1.0] * (width - 1), [None] + [1.0] * (width - 1), [math.inf] * width, [math.nan] * width]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)]


def brute_force(spark, rows, width, clusters, rounds):
    stored = [r for r in spark.createDataFrame(rows, "i bigint, v array<float>").collect()]
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in stored if v and len(v) == width
            and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def assign():
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances), v))
        return found

    for _ in range(rounds):
        groups = {}
        for _, c, _, v in assign():
            groups.setdefault(c, []).append(v)
        for c, members in groups.items():
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    total = sum(f[2] for f in found)
    inertia = {c: sum(f[2] for f in found if f[1] == c) for c in range(clusters)}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], total, names[c]) for i, c, d, _ in found)


@pytest.mark.parametrize("count, width, clusters", [(400, 8, 16), (300, 64, 5), (4, 8, 16)])
def test_clusters_equal_full_search(spark, count, width, clusters):
    rows = vectors(count, width) if count > 20 else vectors(40, width)[:count]
    frame = spark.createDataFrame([(i, v, 7, 7) for i, v in rows], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in centroid_clusters(frame, width=width, clusters=clusters).collect())
    assert found == brute_force(spark, rows, width, min(clusters, len(rows)), 3)


def test_no_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
    assert centroid_clusters(spark.createDataFrame([(1, None, 1, 1)], SCHEMA)).count() == 0


def test_vectors_beyond_the_exact_range_are_refused(spark):
    frame = spark.createDataFrame([(1, [1e9] * 64, 1, 1)], SCHEMA)
    with pytest.raises(Exception, match="component beyond"):
        centroid_clusters(frame)
