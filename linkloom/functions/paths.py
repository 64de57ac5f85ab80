"""Column expressions that derive a configuration name from a result file's path."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring_index,
    when,
)

ConfigRule = Callable[[Column], Column]


def file_name(path: Column | str) -> Column:
    """Return the basename of ``path``."""
    return substring_index(path, "/", -1)


def run_group(path: Column | str) -> Column:
    """Return the file stem minus one trailing digit: ``a/m_df1.json`` becomes ``m_df``.

    The run number is a single digit, so ``run10.json`` is grouped under ``run1``.
    """
    return regexp_replace(file_name(path), r"\d?\.[^.]*\z", "")


def run_folder(path: Column | str) -> Column:
    """Extract ``CONFIG/RUN`` from the path of a ranking job's run record or full ranking.

    Other files map to null and are excluded from reports; ``top100`` is a subset of the ranking.
    """
    run_dir = regexp_extract(path, r"([^/]+/[^/]+)/(?:metadata\.json|ranks)/[^/]+\z", 1)
    return nullif(run_dir, lit(""))


def folder_group(path: Column | str) -> Column:
    """Return the ``CONFIG`` component of ``run_folder``."""
    return substring_index(run_folder(path), "/", 1)


def result_group(path: Column | str) -> Column:
    """Use ``folder_group`` for a ranking job's generically named part files, else ``run_group``."""
    is_job_output = regexp_like(
        path, lit(r"/(metadata\.json|ranks|top100)/part-[^/]*\z")
    )
    return when(is_job_output, folder_group(path)).otherwise(run_group(path))
