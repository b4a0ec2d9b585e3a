"""Maintain the latest valid household income per main earner from out-of-order revisions."""

from pyspark.sql import DataFrame

from rollbook.operators.keys import get_rows_to_upsert, get_rows_to_insert
from rollbook.sources.store import Store, Table
from rollbook.stages.households import drop_income_sentinels, is_income_sentinel

_INCOME_SCHEMA = "year int, label_hkw bigint, row_no bigint, income_value double, income_percentile int"
EARNER_INCOMES = Table(
    "earner_incomes", _INCOME_SCHEMA, keys=("year", "label_hkw"), partition_by=("year",)
)
REJECTED_INCOMES = Table("rejected_incomes", _INCOME_SCHEMA, found_by=("row_no",))


def merge_earner_incomes(store: Store, delivery: DataFrame) -> None:
    """Upsert household incomes into ``EARNER_INCOMES``, keeping the highest ``row_no`` per key.

    Rows with sentinel values (unknown income or institutional household) go to
    ``REJECTED_INCOMES`` and never overwrite existing rows. The merge is idempotent and
    independent of delivery order.
    """
    valid = drop_income_sentinels(delivery)
    rejected = delivery.filter(is_income_sentinel())
    existing = store.read(EARNER_INCOMES, valid)
    existing_rejected = store.read(REJECTED_INCOMES, rejected)
    store.commit(
        {
            EARNER_INCOMES: get_rows_to_upsert(
                valid, existing, EARNER_INCOMES.keys, ["row_no"]
            ),
            REJECTED_INCOMES: get_rows_to_insert(
                rejected, existing_rejected, ["row_no"]
            ),
        }
    )
