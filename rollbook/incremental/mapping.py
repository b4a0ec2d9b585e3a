"""Extend the id mapping with new and backfilled years while keeping existing ids stable."""

from pyspark.sql import DataFrame

from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.store import Store, Table
from rollbook.stages.mapping import assign_dense_ids, build_key_universe

MAPPING = Table(
    "mapping", "id bigint, label bigint, added_by_year int", found_by=("label",)
)


@scratch_scope()
def extend_mapping(store: Store, persons: DataFrame) -> None:
    """Assign the next available ids in ``MAPPING`` to unmapped labels in ``persons`` (year, label).

    New ids are ordered by each person's first year in the input, then by label. Rerunning with
    the same input adds no rows.
    """
    labels = materialize(build_key_universe(persons), "listed")
    new_labels = labels.join(store.read(MAPPING, labels), "label", "left_anti")
    new_mappings = assign_dense_ids(new_labels, start=store.read(MAPPING).count())
    store.commit(
        {MAPPING: new_mappings.withColumnRenamed("first_year", "added_by_year")}
    )
