"""Incremental update jobs for stored tables. ``data_dir`` holds the newly delivered registers."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.incremental.deaths import apply_late_deaths
from rollbook.incremental.earners import merge_earner_incomes
from rollbook.incremental.mapping import extend_mapping
from rollbook.incremental.spells import MergeReport, merge_address_spells
from rollbook.plans.workspace import Workspace
from rollbook.sources.registers import read_object_areas, read_register
from rollbook.sources.store import Store
from rollbook.streaming import addresses, persons, ties
from rollbook.streaming.follow import read_register_stream
from rollbook.years import END_YEAR, Years


def update_mapping(
    spark: SparkSession, data_dir: str, years: Years, store_dir: str
) -> None:
    """Assign ids to new people in the person files for ``years``."""
    extend_mapping(
        Store(spark, store_dir), read_register(spark, data_dir, "persons", years)
    )


def update_earner_incomes(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Merge a household income delivery into the table of each main earner's latest income."""
    delivery = read_register(spark, data_dir, "household_incomes")
    merge_earner_incomes(Store(spark, store_dir), delivery)


def update_address_history(
    spark: SparkSession, data_dir: str, store_dir: str
) -> MergeReport:
    """Merge a delivery of address spells into the cumulative history."""
    delivery = read_register(spark, data_dir, "address_spells")
    return merge_address_spells(Store(spark, store_dir), delivery)


def restate_base(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    years: Years,
    work_dir: str,
) -> DataFrame:
    """Apply late-arriving death records to the stored base tables and report changes per year."""
    workspace = Workspace(spark, work_dir, start_year, end_year)
    changes = apply_late_deaths(
        workspace.base, read_register(spark, data_dir, "deaths"), years
    )
    workspace.report_years("late_deaths", changes.groupBy("year").count(), years)
    return changes


def follow_landing(
    spark: SparkSession,
    stream: str,
    landing_dir: str,
    store_dir: str,
    every: str | None = None,
    borders_of: int = END_YEAR,
) -> None:
    """Run a streaming query that updates a store from new files in ``landing_dir/<register>``.

    ``stream`` is one of universe, latest-addresses, monthly-arrivals, after-death or edges. Streams
    that need municipalities read ``landing_dir/object_areas.parquet``. ``every`` is the trigger
    interval; if omitted, the query stops after processing all available data.
    """
    store = Store(spark, store_dir)

    def read_stream(register: str) -> DataFrame:
        return read_register_stream(spark, f"{landing_dir}/{register}", register)

    def read_spells_and_areas() -> tuple[DataFrame, DataFrame]:
        return read_stream("address_spells"), read_object_areas(
            spark, landing_dir, [borders_of]
        )

    match stream:
        case "universe":
            query = persons.track_universe(read_stream("persons"), store, every)
        case "latest-addresses":
            query = addresses.track_latest_addresses(
                *read_spells_and_areas(), store, borders_of, every
            )
        case "monthly-arrivals":
            query = addresses.track_monthly_arrivals(
                *read_spells_and_areas(), store, borders_of, every
            )
        case "after-death":
            spells = read_stream("address_spells")
            deaths = read_stream("deaths")
            query = addresses.track_registrations_after_death(
                spells, deaths, store, every
            )
        case "edges":
            query = ties.track_edges(read_stream("network_ties"), store, every)
        case _:
            raise ValueError(f"there is no stream {stream}")
    query.awaitTermination()
