from collections import defaultdict
from datetime import UTC, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from linkloom.jobs.changes import LinkTable
from linkloom.operators import changes
from linkloom.sources import batches
from linkloom.sources.tables import SCHEMAS
from tests import edits
from tests.support import assert_same_rows, create_edges_df, rows_of, table


def create_changes_df(spark, rows):
    return table(spark, rows, SCHEMAS["link_changes"])


def test_applies_latest_change_per_edge(spark, as_if_huge):
    updated_edges = changes.apply_changes(
        create_edges_df(spark, edits.BASE_EDGES),
        create_changes_df(spark, edits.generate_change_feed()),
    )
    assert rows_of(updated_edges) == sorted(
        edits.final_edges(edits.generate_change_feed())
    )


def test_link_history_matches_change_feed_replay(spark, as_if_huge):
    intervals_by_link = defaultdict(
        list, {link: [[None, None]] for link in edits.BASE_EDGES}
    )
    for _, changed_at, _, op, *link in edits.get_valid_edits(
        edits.generate_change_feed()
    ):
        intervals = intervals_by_link[tuple(link)]
        is_active = intervals and intervals[-1][1] is None
        if op == "add" and not is_active:
            intervals.append([changed_at, None])
        elif op == "remove" and is_active:
            intervals[-1][1] = changed_at
    expected = [
        (*link, n, *interval)
        for link in intervals_by_link
        for n, interval in enumerate(intervals_by_link[link], 1)
    ]
    history = changes.build_link_history(
        create_edges_df(spark, edits.BASE_EDGES),
        create_changes_df(spark, edits.generate_change_feed()),
    )
    assert_same_rows(rows_of(history), expected)

    as_of_time = edits.START_TIME + timedelta(hours=15)
    applied_changes = [
        row for row in edits.generate_change_feed() if row[1] <= as_of_time
    ]
    snapshot = changes.get_edges_as_of(history, lit(as_of_time.replace(tzinfo=UTC)))
    assert rows_of(snapshot) == sorted(edits.final_edges(applied_changes))


def test_merge_is_idempotent_and_order_independent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    rows = sorted(edits.generate_change_feed(), key=lambda row: row[1])
    LinkTable(spark, str(tmp_path)).start_from(create_edges_df(spark, edits.BASE_EDGES))
    for batch in (rows[180:], rows[:90], rows[90:180], rows[:90]):
        LinkTable(spark, str(tmp_path)).merge(create_changes_df(spark, batch))
    link_table = LinkTable(spark, str(tmp_path))
    assert {
        row[:2]: row[2] for row in rows_of(link_table.edges())
    } == edits.final_edges(rows)
    assert_same_rows(
        rows_of(link_table.invalid_changes()),
        set(rows) - set(edits.get_valid_edits(rows)),
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    link_table = LinkTable(spark, str(tmp_path))
    link_table.start_from(create_edges_df(spark, edits.BASE_EDGES))
    batch = create_changes_df(spark, edits.generate_change_feed())
    failing_expr = expr(
        "IF(op = 'add' AND dst = 'e', raise_error('machine lost'), changed_at)"
    )
    with pytest.raises(Exception, match="machine lost"):
        link_table.merge(batch.repartition(3).withColumn("changed_at", failing_expr))
    assert rows_of(link_table.edges()) == sorted(
        (*link, None) for link in edits.BASE_EDGES
    )
    link_table.merge(batch)
    assert {
        row[:2]: row[2] for row in rows_of(link_table.edges())
    } == edits.final_edges(edits.generate_change_feed())
