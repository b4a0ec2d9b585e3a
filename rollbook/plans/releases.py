"""Publish a yearly panel release alongside the previous one and compute the diff between them."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.panel import read_panel, run_panel
from rollbook.plans.workspace import Workspace
from rollbook.session import small_tasks
from rollbook.sources.exports import read_yearly_table, write_yearly_table
from rollbook.sources.scratch import scratch_scope, snapshot
from rollbook.stages.combine import NODE_COLUMNS, InvalidPanelError
from rollbook.years import year_range

_CHANGES_SCHEMA = (
    "label bigint, id bigint, change string, changed_columns array<string>"
)
_RELATIVE_TOLERANCE = 1e-9


def release_folder(work_dir: str, start_year: int, end_year: int) -> str:
    """Return the working directory of the release for the given year range."""
    return f"{work_dir}/release_{start_year}_{end_year}"


@scratch_scope()
def publish_release(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    work_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Publish a new release and return its diff against the release ending one year earlier.

    The previous release is read from the run in ``work_dir/release_<start>_<end>`` and is not
    modified. Raises ``InvalidPanelError`` if a row was removed or an id has changed.
    """
    previous_dir = release_folder(work_dir, start_year, end_year - 1)
    old = read_panel(spark, start_year, end_year - 1, previous_dir)
    release_dir = release_folder(work_dir, start_year, end_year)
    years = year_range(start_year, end_year)
    new = run_panel(
        spark, data_dir, start_year, end_year, release_dir, allow_absent=allow_absent
    )
    person_count = (
        Workspace(spark, release_dir, start_year, end_year).mapping.read().count()
    )
    with small_tasks(spark, 2 * person_count * len(years)):
        write_yearly_table(compare_releases(old, new), f"{release_dir}/changes", years)
    return read_yearly_table(spark, f"{release_dir}/changes", years, _CHANGES_SCHEMA)


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added or changed in ``new``, with the names of the changed columns."""
    diff_exprs = ", ".join(
        f"IF({_values_match_sql(name)}, NULL, '{name}')"
        for name in sorted(NODE_COLUMNS)
    )
    joined_df = new.alias("new").join(old.alias("old"), ["year", "label"], "full")
    diff_df = joined_df.selectExpr(
        "year",
        "label",
        "new.id AS id",
        "IF(old.id IS NULL, 'added', 'changed') AS change",
        f"IF(old.id IS NULL, array(), array_compact(array({diff_exprs}))) AS changed_columns",
    ).filter("change = 'added' OR size(changed_columns) > 0")
    changes = snapshot(
        diff_df, "changes", lost="count_if(array_contains(changed_columns, 'id'))"
    )
    if id_mismatch_count := changes.measures["lost"]:
        raise InvalidPanelError(
            f"{id_mismatch_count} rows of the previous release are gone or have another id"
        )
    return changes.table


def _values_match_sql(column: str) -> str:
    old, new = f"old.{column}", f"new.{column}"
    if NODE_COLUMNS[column] != "double":
        return f"{old} <=> {new}"
    within_tolerance = (
        f"abs({old} - {new}) < {_RELATIVE_TOLERANCE} * greatest(abs({old}), abs({new}))"
    )
    return f"{old} <=> {new} OR {within_tolerance}"
