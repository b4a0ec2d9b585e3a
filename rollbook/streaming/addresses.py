"""Tables maintained from a stream of address records with late, duplicate and corrected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.numbers import is_digits
from rollbook.operators.joins import skew_join
from rollbook.operators.keys import get_rows_to_upsert, get_rows_to_insert
from rollbook.quality.validation import filter_valid_spells
from rollbook.sources.registers import ADDRESS
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store, Table
from rollbook.stages.location import UNKNOWN_MUNICIPALITY, with_municipality
from rollbook.streaming.follow import follow
from rollbook.years import END_YEAR

LATEST_ADDRESSES = Table(
    "latest_addresses",
    """label bigint, row_no bigint, valid_from string, valid_to string, object_type string,
       object_id string, gemeente_code string""",
    keys=("label",),
)

ARRIVALS = Table(
    "arrivals",
    "label bigint, start_date date, object_type string, object_id string",
    found_by=("label", "start_date"),
)
MONTHLY_ARRIVALS = Table(
    "monthly_arrivals",
    "month_start date, gemeente_code string, arrivals bigint",
    keys=("month_start", "gemeente_code"),
)

KNOWN_SPELLS = Table(
    "spells",
    "row_no bigint, label bigint, valid_from string, valid_to string",
    found_by=("label",),
)
KNOWN_DEATHS = Table("deaths", "label bigint, death_date string", found_by=("label",))
ALERTS = Table(
    "alerts",
    "row_no bigint, label bigint, death_date string, valid_to string, starts_after_death boolean",
)


def track_latest_addresses(
    spells: DataFrame,
    object_areas: DataFrame,
    store: Store,
    boundary_year: int = END_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into ``LATEST_ADDRESSES``. A late-arriving older spell never overwrites a newer one."""
    dated_spells = spells.filter(
        is_digits("valid_from") & (F.length("valid_from") == 8)
    )

    def compute_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        existing = store.read(LATEST_ADDRESSES, batch)
        upserts = get_rows_to_upsert(
            batch, existing, ["label"], ["valid_from", "row_no"]
        )
        return {
            LATEST_ADDRESSES: with_municipality(upserts, object_areas, boundary_year)
        }

    return follow(
        dated_spells.drop("address_role", "recorded_on"), store, compute_changes, every
    )


def track_monthly_arrivals(
    spells: DataFrame,
    object_areas: DataFrame,
    store: Store,
    boundary_year: int = END_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``MONTHLY_ARRIVALS``. Late rows count towards their start month."""
    arrival_keys = ["label", "start_date", *ADDRESS]
    monthly_keys = list(MONTHLY_ARRIVALS.keys)

    def compute_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        new_arrivals = materialize(
            get_rows_to_insert(batch, store.read(ARRIVALS, batch), arrival_keys),
            "arrivals",
        )
        grouped = with_municipality(new_arrivals, object_areas, boundary_year).groupBy(
            F.expr("trunc(start_date, 'month') AS month_start"),
            F.expr(
                f"coalesce(gemeente_code, '{UNKNOWN_MUNICIPALITY}') AS gemeente_code"
            ),
        )
        increments = materialize(grouped.count(), "months")
        updated_counts = increments.join(
            store.read(MONTHLY_ARRIVALS, increments), monthly_keys, "left"
        ).selectExpr(*monthly_keys, "coalesce(arrivals, 0) + count AS arrivals")
        return {ARRIVALS: new_arrivals, MONTHLY_ARRIVALS: updated_counts}

    return follow(
        filter_valid_spells(spells).select(*arrival_keys), store, compute_changes, every
    )


def track_registrations_after_death(
    spells: DataFrame, deaths: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append spells that end after the person's death to ``ALERTS``, regardless of arrival order."""
    events = (
        spells.filter("valid_to IS NOT NULL")
        .select("row_no", "label", "valid_from", "valid_to")
        .unionByName(
            deaths.filter("death_date IS NOT NULL").select("label", "death_date"),
            allowMissingColumns=True,
        )
    )

    def compute_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        existing_spells = store.read(KNOWN_SPELLS, batch)
        existing_deaths = store.read(KNOWN_DEATHS, batch)
        batch_spells = batch.filter("death_date IS NULL").select(
            *existing_spells.columns
        )
        batch_deaths = batch.filter("death_date IS NOT NULL").select(
            *existing_deaths.columns
        )
        new_spells = materialize(
            get_rows_to_insert(batch_spells, existing_spells, ["row_no"]), "spells"
        )
        new_deaths = materialize(
            get_rows_to_insert(batch_deaths, existing_deaths, existing_deaths.columns),
            "deaths",
        )
        # Incremental join: each match is emitted only in the batch where its later side arrives.
        matches = skew_join(
            new_spells, existing_deaths.union(new_deaths), ["label"]
        ).unionByName(skew_join(existing_spells, new_deaths, ["label"]))
        alerts = matches.filter("valid_to > death_date").selectExpr(
            "*", "coalesce(valid_from > death_date, false) AS starts_after_death"
        )
        return {KNOWN_SPELLS: new_spells, KNOWN_DEATHS: new_deaths, ALERTS: alerts}

    return follow(events, store, compute_changes, every)
