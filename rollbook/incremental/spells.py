"""Maintain the cumulative address history, where later rows correct earlier spells."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keys import get_rows_to_insert
from rollbook.sources.registers import SCHEMAS
from rollbook.sources.scratch import materialize, scratch_scope, snapshot
from rollbook.sources.store import Store, Table

log = logging.getLogger(__name__)

ADDRESS_HISTORY = Table(
    "address_history",
    """label bigint, valid_from string, valid_to string, object_type string, object_id string,
       recorded_on date, row_no bigint, versions bigint""",
    keys=("label", "valid_from"),
)
MERGED_ROWS = Table("merged_rows", "row_no bigint", found_by=("row_no",))
REJECTED_SPELLS = Table(
    "rejected_spells", SCHEMAS["address_spells"], found_by=("row_no",)
)

# Field order matters: structs compare field by field, so the maximum is the latest version.
_VERSION = "struct(recorded_on, row_no, valid_to, object_type, object_id)"


@dataclass(frozen=True)
class MergeReport:
    """Counts of newly inserted keys and of existing keys that received another version."""

    inserted: int
    updated: int


@scratch_scope()
def merge_address_spells(store: Store, delivery: DataFrame) -> MergeReport:
    """Upsert spells into ``ADDRESS_HISTORY``, keeping the entire latest recorded row per key.

    Rows with a null ``valid_from`` go to ``REJECTED_SPELLS``. Processed row numbers are tracked,
    so ``versions`` counts each row once, even if it is duplicated within or across deliveries.
    """
    keys = list(ADDRESS_HISTORY.keys)
    valid = delivery.filter("valid_from IS NOT NULL")
    processed_rows = store.read(MERGED_ROWS, valid)
    new_rows = materialize(
        get_rows_to_insert(valid, processed_rows, ["row_no"]), "spells"
    )
    history = store.read(ADDRESS_HISTORY, new_rows)
    existing = history.selectExpr(*keys, f"{_VERSION} AS stored", "versions")
    incoming = new_rows.groupBy(*keys).agg(
        F.expr(f"max({_VERSION}) AS delivered"), F.expr("count(*) AS added")
    )
    joined = snapshot(
        incoming.join(existing, keys, "left"), "spells", updated="count(stored)"
    )
    changes = joined.table.selectExpr(
        *keys,
        "inline(array(greatest(delivered, stored)))",
        "coalesce(versions, 0) + added AS versions",
    )
    rejected = delivery.filter("valid_from IS NULL")
    existing_rejected = store.read(REJECTED_SPELLS, rejected)
    store.commit(
        {
            ADDRESS_HISTORY: changes,
            MERGED_ROWS: new_rows,
            REJECTED_SPELLS: get_rows_to_insert(
                rejected, existing_rejected, ["row_no"]
            ),
        }
    )
    report = MergeReport(
        joined.rows - joined.measures["updated"], joined.measures["updated"]
    )
    log.info(
        "address spells: %d keys inserted, %d updated", report.inserted, report.updated
    )
    return report
