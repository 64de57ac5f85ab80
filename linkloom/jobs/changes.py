"""Jobs that update a stored graph and its ranking from a link change feed."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import changes as edits
from linkloom.operators.rank_variants import rank_with_warm_start
from linkloom.sources.batches import UpsertTable
from linkloom.sources.tables import SCHEMAS, overwrite_table

WARM_START_ITERATIONS = 5


class LinkTable:
    """Persistent edge table with idempotent, order-independent merges of change batches.

    Deleted links are kept as tombstones (``present`` is false), so an older, late-arriving add
    cannot restore them. A merge writes only its batch, and an interrupted merge has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._states = UpsertTable(
            spark,
            f"{path}/links",
            edits.LINK_STATE_SCHEMA,
            edits.LINK_KEY,
            edits.CHANGE_ORDER,
        )
        self._invalid = UpsertTable(
            spark, f"{path}/invalid", SCHEMAS["link_changes"], ["change_id"]
        )

    def start_from(self, edges: DataFrame) -> None:
        """Write the initial snapshot of links. Repeated calls have no effect."""
        self._states.upsert(edits.build_initial_link_states(edges), 0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert valid ``changes`` and quarantine invalid ones.

        Previously merged changes have no effect, so a stream can replay a batch, and streaming
        and batch merges can alternate on the same table.
        """
        self._invalid.upsert(changes.where(~edits.is_valid_change()))
        self._states.upsert(
            edits.changes_to_link_states(changes), max(self._states.next_number(), 1)
        )

    def states(self) -> DataFrame:
        """Return every known link with ``present`` and its latest change's id and timestamp."""
        return self._states.read()

    def edges(self) -> DataFrame:
        """Return ``src, dst, last_change_id`` for currently active links."""
        active_df = self.states().where("present")
        return active_df.selectExpr("src", "dst", "change_id AS last_change_id")

    def invalid_changes(self) -> DataFrame:
        """Return the quarantined changes, deduplicated by ``change_id``."""
        return self._invalid.read()


def history_job(edges: DataFrame, changes: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with the validity intervals of each link."""
    return overwrite_table(edits.build_link_history(edges, changes), output_path)


def warm_refresh_job(
    edges: DataFrame,
    changes: DataFrame,
    stored_ranks: DataFrame,
    output_path: str,
    iterations: int = WARM_START_ITERATIONS,
) -> DataFrame:
    """Rank the updated graph, warm-starting from ``stored_ranks``, and overwrite ``output_path``.

    Adds new pages and drops those no longer in the graph. Can update the stored ranking in place.
    """
    ranks = rank_with_warm_start(
        edits.apply_changes(edges, changes), stored_ranks, iterations
    )
    return overwrite_table(ranks, output_path)
