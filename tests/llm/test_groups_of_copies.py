"""Exact duplicates, spelling variants and vector clusters against plain brute force.

All texts, words and vectors are invented for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from matchday.llm.exact_duplicates import exact_duplicates
from matchday.llm.spelling_variants import spelling_variants
from matchday.llm.tables import prepare_session
from matchday.llm.vector_clusters import cluster_vectors


@pytest.fixture(scope="module", autouse=True)
def _library(spark):
    prepare_session(spark)


def table(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.mark.parametrize("digits", [32, 1])       # with one digit, nearly all texts collide
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_equal_a_plain_grouping(spark, scratch, keep, digits):
    rng = random.Random(digits)
    texts = [None, "", "a", "A", "a ", "á", "á", "x" * 100_000, "x" * 100_000 + "y", *(str(i) for i in range(40))]
    rows = [(i, rng.choice(texts), "x") for i in range(300)] + [(i, "hot", "x") for i in range(300, 500)]
    docs = table(spark, rows, "doc_id long, text string, kept string", f"{scratch}/docs")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    pick = min if keep == "smallest" else max
    expected = {(i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    got = exact_duplicates(docs, keep, digits).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected


def test_one_of_repeated_rows_stays_and_null_ids_go_first(spark, scratch):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    docs = table(spark, rows, "doc_id long, text string", f"{scratch}/docs")
    for keep in ("smallest", "largest"):
        got = exact_duplicates(docs, keep)
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got.where("kept").collect()) == Counter(
            [(1, 1, 3), (None, None, 2), (2, 2, 1)])
    assert exact_duplicates(docs.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(texts, shortest, least, ratio):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(r for r in runs if len(r) >= shortest).items() if k >= least}
    form, links = {}, {}
    for w in n:
        around = [v for v in n if near(v, w)]
        links[w] = len(around)
        best = min(around, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], links[w], n.get(form[w])))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    # Few letters make many near words; frequencies differ by powers of the ratio.
    words = ["".join(rng.choices("abÉ", k=rng.randint(3, 6))) for _ in range(150)]
    texts = [None, "", " 12 ", "aaaa aaaaa aaaaa aaaaaa", "Éaab Éaab éaab éaab", "z" * 20_000, "z" * 20_000, "z" * 19_999 + " " + "z" * 19_999]
    texts += [" ".join([w.upper() if i % 2 else w] * 3 ** rng.randint(0, 5)) + ("," if i % 3 else "×b") for i, w in enumerate(words)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = [tuple(r) for r in spelling_variants(docs, 4, 2, 3).collect()]
    expected = brute_variants(texts, 4, 2, 3)
    assert len(got) == len(expected) and set(got) == expected
    assert any(root != form and form for _, form, root, *_ in got)
    assert spelling_variants(docs.limit(0)).count() == 0


def brute_clusters(vectors, k, rounds, seed):
    x = {i: [math.floor(1024 * v) for v in c] for i, c in vectors.items()}
    first = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [x[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in x.items()}

    for _ in range(rounds):
        members = defaultdict(list)
        for i, (_, j) in assign().items():
            members[j].append(x[i])
        centroids = [[sum(c) // len(members[j]) for c in zip(*members[j])] if members[j] else centroids[j] for j in range(len(centroids))]
    best = assign()
    inertia = Counter()
    for d, j in best.values():
        inertia[j] += d
    return {(i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
            for i, (d, j) in best.items()}


def test_clusters_equal_exact_arithmetic(spark, scratch):
    rng = random.Random(4)
    vectors = {i: [rng.choice([-1.0, -0.25, 0.0, 0.001, 0.5]) for _ in range(4)] for i in range(200)}   # many ties
    vectors |= {i: [rng.gauss(0, 1) for _ in range(4)] for i in range(200, 300)}
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0]]
    rows = [*((i, v, 7) for i, v in vectors.items()), *((1000 + i, v, 7) for i, v in enumerate(odd))]
    # Components as stored: single precision.
    given = table(spark, rows, "vec_id long, embedding array<float>, cluster int", f"{scratch}/vectors")
    stored = {r.vec_id: r.embedding for r in given.where("vec_id < 1000").collect()}
    got = [tuple(r) for r in cluster_vectors(given, 8, 4, 3, size=4).collect()]
    assert len(got) == 300 and set(got) == brute_clusters(stored, 8, 4, 3)
    few = given.where("vec_id < 3 OR vec_id >= 1000")
    assert {tuple(r) for r in cluster_vectors(few, 8, 2, 3, size=4).collect()} == brute_clusters({i: stored[i] for i in range(3)}, 8, 2, 3)
    assert cluster_vectors(given.limit(0), size=4).count() == 0
    huge = spark.createDataFrame([(None, [3e38] * 64), (1, [-3e38] * 64)], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in cluster_vectors(huge).collect()) == [0, 0]
