"""Track the years in which each person is listed, from person files arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.store import Store, Table
from rollbook.streaming.follow import follow

LISTINGS = Table("listings", "label bigint, years array<int>", keys=("label",))


def track_universe(
    persons: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each label's set of years. Set union is idempotent, so duplicates have no effect."""

    def compute_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        upserts = (
            batch.groupBy("label")
            .agg(F.expr("collect_set(year) AS delivered"))
            .join(store.read(LISTINGS, batch), "label", "left")
            .withColumn("years", F.expr("coalesce(years, array())"))
            .filter("size(array_except(delivered, years)) > 0")
            .selectExpr("label", "sort_array(array_union(years, delivered)) AS years")
        )
        return {LISTINGS: upserts}

    return follow(persons, store, compute_changes, every)


def read_universe(store: Store) -> DataFrame:
    """Return each label's first year, last year and number of years listed."""
    return store.read(LISTINGS).selectExpr(
        "label",
        "array_min(years) AS first_year",
        "array_max(years) AS last_year",
        "size(years) AS years_listed",
    )
