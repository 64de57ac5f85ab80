"""A small change feed of link edits, and the expected results of replaying it sequentially."""

import random
from datetime import datetime, timedelta

START_TIME = datetime(2025, 3, 3)
BASE_EDGES = {("a", "b"), ("b", "b"), ("c", "a"), ("still", "there")}


def generate_change_feed(size: int = 240) -> list[tuple]:
    """Generate out-of-order edits with a hot key, tied timestamps, duplicates and invalid rows."""
    rng = random.Random(7)
    rows = []
    targets = [*"abcde", "", None]
    for i in range(size):
        link = ("a", "b") if i % 3 == 0 else (rng.choice("abcd"), rng.choice(targets))
        changed_at = START_TIME + timedelta(minutes=90 * rng.randrange(30))
        logged_at = changed_at + timedelta(seconds=rng.choice([1, 600, 601, 200_000]))
        op = rng.choice(["add", "remove"] * 5 + ["ADD", None])
        rows.append((i * 3, changed_at, logged_at, op, *link))
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def get_valid_edits(rows: list[tuple]) -> list[tuple]:
    """Return the valid edits, deduplicated and sorted by event time and change ID."""
    valid_rows = {
        row for row in rows if row[3] in ("add", "remove") and row[4] and row[5]
    }
    return sorted(valid_rows, key=lambda row: (row[1], row[0]))


def get_latest_edits(rows: list[tuple]) -> dict[tuple[str, str], tuple]:
    """Return the latest valid edit for each link."""
    return {row[4:]: row for row in get_valid_edits(rows)}


def final_edges(rows: list[tuple]) -> dict[tuple[str, str], int | None]:
    """Map each link in the final graph to its latest change ID, or None if it was never edited."""
    latest_edits = get_latest_edits(rows)
    added = {link: row[0] for link, row in latest_edits.items() if row[3] == "add"}
    return dict.fromkeys(BASE_EDGES - latest_edits.keys()) | added
