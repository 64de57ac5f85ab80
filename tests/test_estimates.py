import math
import random
from itertools import combinations

import numpy as np
import pytest

from linkloom.jobs.load import sketch_job
from linkloom.operators import similarity, sketches, walks
from linkloom.queries import sql_parts as sql
from tests import brute_force
from tests.support import collect_by_key, create_edges_df, create_lines_df, rows_of


def test_sketch_job_counts_new_files_incrementally(spark, tmp_path):
    sketch_job(
        create_lines_df(spark, {"old": ["<a> <L> <b>"], "void": ["#"]}),
        str(tmp_path),
        "L",
    )
    new_lines = create_lines_df(spark, {"new": ["<a> <L> <b>", "<b> <L> <c>"]})
    assert rows_of(sketch_job(new_lines, str(tmp_path), "L")) == [
        ("all", "", 3, 2, 3),
        ("file", "new", 2, 2, 3),
        ("file", "old", 1, 1, 2),
        ("file", "void", 0, 0, 0),
    ]


def test_finds_heavy_hitters_among_many_rare_targets(spark):
    target_expr = "CASE WHEN id < 500 THEN 'early' WHEN id % 97 = 0 THEN 'spread' ELSE string(id) END"
    pairs = spark.range(50_000).selectExpr("'page' AS src", f"{target_expr} AS dst")
    actual = collect_by_key(sketches.find_frequent_targets(pairs, one_in=100))
    assert actual == {"early": (500, 50_000), "spread": (510, 50_000)}


def test_random_walks_are_independent_of_partitioning_and_skew_handling(spark, request):
    edges = create_edges_df(spark, brute_force.make_hub_graph())
    baseline = rows_of(walks.rank_by_random_walks(edges, damping=0.3))
    request.getfixturevalue("as_if_huge")
    assert (
        rows_of(walks.rank_by_random_walks(edges.repartition(3), damping=0.3))
        == baseline
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_pages_match_brute_force_jaccard(
    spark, as_if_huge, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_CROWDED", 3)
    rng = random.Random(5)
    target_pool = [f"t{i}" for i in range(30)]
    templates = [rng.sample(target_pool, size) for size in (3, 4, 8, 12, 20)]
    targets = {
        f"page{i}": {"home", *rng.choice(templates)[rng.randrange(2) :]}
        | set(rng.sample(target_pool, rng.randrange(3)))
        for i in range(120)
    }
    expected = [
        (a, b, len(targets_a & targets_b) / len(targets_a | targets_b))
        for (a, targets_a), (b, targets_b) in combinations(sorted(targets.items()), 2)
        if min(len(targets_a), len(targets_b)) >= 5
        and len(targets_a & targets_b) / len(targets_a | targets_b) >= threshold
    ]
    edges = create_edges_df(
        spark, [(src, dst) for src, dsts in targets.items() for dst in dsts]
    )
    assert {threshold, 1.0} <= {row[2] for row in expected}
    assert rows_of(similarity.find_similar_pages(edges, threshold)) == expected
