import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from revisit.llm import minhash, queries
from revisit.llm.components import ConnectedComponents
from revisit.llm.minhash import drop_near_duplicates, find_near_copies
from revisit.llm.shingles import Banding, shingle_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    make_df,
    connected_components,
    read_table_rows,
    words,
)


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(1, len(tokens) - 4)) if tokens else ()
        shingles[doc_id] = {b" ".join(tokens[start : start + 5]) for start in starts}
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 7 * len(left & right) >= 3 * (len(left) + len(right))
    )
    roots = connected_components(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(0)
    prefix, base, window_source, long_doc = (
        words(rng, count) for count in (64, 200, 260, 20_000)
    )
    docs = [prefix + words(rng, length) for length in range(4, 50)]
    docs += [base[:i] + ["edit"] + base[i + 1 :] for i in range(0, 200, 4)]
    docs += [window_source[start : start + 104] for start in range(0, 150, 13)]
    docs += [
        long_doc,
        long_doc[:-500],
        long_doc[:9000] + words(rng, 11_000),
        *[words(rng, 30)] * 60,
    ]
    template = words(rng, 150)
    for _ in range(150):
        edit_indices = rng.sample(range(150), rng.randint(2, 6))
        docs.append(
            [
                rng.choice("xy") if i in edit_indices else w
                for i, w in enumerate(template)
            ]
        )
    for _ in range(10):
        full_doc = words(rng, 44)
        docs += [full_doc, full_doc[:34], full_doc[11:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É b",
        "é b",
        "two\twords",
        *map(" ".join, docs),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_brute_force(spark, any_limits, monkeypatch):
    monkeypatch.setattr(minhash, "_STRIP_SHINGLES", 10_000)
    texts = make_edge_case_corpus()
    assert sorted(
        find_near_copies(documents(spark, texts.items())).collect()
    ) == brute_force_dedup(texts)


def test_deduplication_preserves_all_columns_and_null_id_rows(spark):
    expected = [(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (4, ""), (5, "")]
    deduped_df = drop_near_duplicates(
        documents(spark, [*expected, (2, "A  b"), (2, "A  b")])
    )
    assert row_counts(deduped_df) == row_counts(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_near_copies(documents(spark, [])).collect() == []


def test_false_negative_rate_matches_banding_estimate():
    banding = Banding(halves=6)
    rng = random.Random(1)
    misses = []
    for _ in range(1500):
        full_doc = words(rng, 44)
        shingles = (
            shingle_hashes(" ".join(doc).encode(), 5)
            for doc in (full_doc, full_doc[:34])
        )
        left, right = (
            banding.half_keys(hashes, banding.permutations()) for hashes in shingles
        )
        misses.append((left == right).sum() < 2)
    assert np.mean(misses) == pytest.approx(banding.miss_rate(0.75), abs=0.03)
    assert Banding().miss_rate(0.75) < 1e-4


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, node) for node in range(500, 600)),
        (700, 700),
        (None, 701),
    ]
    nodes = [*path, *range(500, 600), 700, 701, 999]
    components = ConnectedComponents.of(
        make_df(spark, edges, "a long, b long").select("a", "b")
    )
    result_df = components.label(
        make_df(spark, zip(nodes), "node long").select("node"), "node", "root"
    )
    assert dict(result_df.collect()) == connected_components(nodes, edges[:-1])


def test_query_matches_brute_force(spark, folders):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(folders["sample"], "documents")
    }
    assert sorted(
        queries.near_copies(spark, folders["sample"]).collect()
    ) == brute_force_dedup(texts)
