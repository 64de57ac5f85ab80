"""Evaluate the models on held-out data, using metrics computed independently in the tests."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from linkloom.learning import run_time, suggestions, topics
from linkloom.operators.graph import open_graph
from linkloom.queries import inputs
from linkloom.sources.tables import read_table
from tests import brute_force
from tests.support import collect_by_key, get_data_dir, create_edges_df, rows_of, table


def split(edges):
    held_out = {edge for edge in edges if brute_force.md5_mod(" ".join(edge), 10) == 0}
    return {(src, dst) for src, dst in edges - held_out if src != dst}, held_out


def test_held_out_labels_do_not_leak_into_predictions(spark, as_if_huge):
    edges = brute_force.make_hub_graph()
    is_test = {
        node: brute_force.md5_mod(node, 5) == 0 for node in brute_force.get_nodes(edges)
    }

    def predict(test_topic, train_topics):
        rows = [
            (node, test_topic if is_held_out else train_topics[len(node) % 2])
            for node, is_held_out in is_test.items()
        ]
        labels = table(spark, rows, "node string, topic string")
        return collect_by_key(
            topics.propagate_topic_labels(
                create_edges_df(spark, edges), labels
            ).predictions
        )

    assert predict("even", ["even", "odd"]) == predict("other", ["even", "odd"])
    assert {topic for _, topic in predict("other", [None, ""]).values()} == {None}


def test_label_propagation_counts_unreached_pages(spark):
    seed_node = next(name for name in "abcdef" if brute_force.md5_mod(name, 5))
    chain = create_edges_df(spark, pairwise([seed_node, *"1234567"]))
    labels = table(spark, [(seed_node, "art")], "node string, topic string")
    assert topics.propagate_topic_labels(chain, labels, iterations=4).unreached == 3


def assert_valid_suggestions(rows, train_edges):
    targets = brute_force.build_adjacency_sets(train_edges)
    suggestions_by_src = defaultdict(list)
    for src, *suggestion in rows:
        suggestions_by_src[src].append(suggestion)
    eligible = {
        src: targets.keys() - linked - {src}
        for src, linked in targets.items()
        if linked
    }
    assert suggestions_by_src.keys() == {
        src for src, candidates in eligible.items() if candidates
    }
    for src, suggested in suggestions_by_src.items():
        positions, pages, scores = zip(*suggested)
        assert positions == tuple(range(1, min(10, len(eligible[src])) + 1))
        assert len(set(pages)) == len(pages) and set(pages) <= eligible[src]
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_hub_linking_to_most_pages_still_gets_suggestions(spark, as_if_huge):
    edges = brute_force.make_hub_graph()
    result = suggestions.fit_link_suggestions(create_edges_df(spark, edges))
    rows, (train_edges, held_out) = rows_of(result.suggestions), split(edges)
    assert_valid_suggestions(rows, train_edges)
    assert result.hits == len({(row[0], row[2]) for row in rows} & held_out)


def test_candidates_extend_past_already_linked_top_community_targets(spark):
    edges = {(f"fan{n}", f"star{m}") for n in range(30) for m in range(40)}
    edges |= {(f"fan{n}", "newcomer") for n in range(15)}
    edges |= {(f"stranger{n}", f"famous{m}") for n in range(60) for m in range(70)}
    with open_graph(create_edges_df(spark, edges)) as graph:
        candidates = suggestions._add_candidate_features(
            graph, suggestions._generate_candidates(graph, 10)
        )
        new_links = candidates.where(
            "src = 'fan29' AND NOT hidden AND votes > 0"
        ).select("dst", "votes")
        assert rows_of(new_links) == [("newcomer", 15)]


def test_run_time_model_is_accurate_and_reusable(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    model_path = str(tmp_path / "model")
    launches = read_table(spark, data_dir, "cluster_launches")
    fit = run_time.train_run_time_model(
        inputs.runs(spark, data_dir), launches, model_path
    )
    rows = rows_of(fit.predictions)
    errors = [
        abs(predicted / actual - 1)
        for _, role, actual, predicted in rows
        if role == "test"
    ]
    assert len(errors) > 200 and statistics.median(errors) < 0.15
    assert fit.test_error == pytest.approx(statistics.median(errors), abs=0.005)

    plans = [
        (2, 10**8, 10, "df", "lean-2"),
        (6, 10**8, 10, "df", "lean-2"),
        (1, 1, 1, None, "new"),
    ]
    numeric_fields = "num_workers int, total_lines bigint, num_iterations int"
    schema = f"{numeric_fields}, strategy string, worker_type string"
    predictions = run_time.predict_run_time(table(spark, plans, schema), model_path)
    seconds = collect_by_key(predictions.select("num_workers", "predicted_seconds"))
    assert 0 < seconds[1] < seconds[6] < seconds[2]
