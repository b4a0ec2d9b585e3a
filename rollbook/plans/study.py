"""Tables shared across analyses, derived lazily from a directory of registers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import join_attributes
from rollbook.sources.delimited import MissingDeliveryError
from rollbook.sources.files import exists
from rollbook.sources.registers import (
    ADDRESS,
    SCHEMAS,
    read_object_areas,
    read_register,
)
from rollbook.stages.base import (
    build_base,
    compute_activity_years,
    parse_persons,
    with_active_years,
)
from rollbook.stages.combine import combine_stages
from rollbook.stages.education import (
    CODING_PERIODS,
    CodingPeriod,
    build_education,
    build_crosswalk,
)
from rollbook.stages.households import (
    find_households,
    get_main_earners,
    with_earner,
    with_household,
)
from rollbook.stages.income import (
    build_income,
    rank_household_income,
    assign_household_income,
)
from rollbook.stages.location import (
    build_homes,
    build_locations,
    find_home_spells,
    restrict_to_active_years,
)
from rollbook.stages.mapping import build_mapping
from rollbook.stages.municipalities import build_codebook, build_municipalities
from rollbook.stages.neighbourhoods import build_neighbourhoods
from rollbook.years import (
    STUDY_YEARS,
    Years,
    filter_years,
    income_years,
    validate_years,
    explode_year_bitmask,
)


@dataclass(frozen=True)
class Edition:
    """A snapshot of the address register at the end of ``year``, stored as Parquet at ``path``."""

    year: int
    path: str


class Study:
    """Tables derived from the registers in ``data_dir`` for the given ``years``.

    Most tables are lazily evaluated. The id mapping, households and income ranking trigger Spark
    jobs on first access. Pass ``mapping`` to reuse previously assigned ids, for example from a
    longer range of years.

    ``editions`` maps each year to the address edition that determines who is active; homes always
    come from the latest one. ``recorded_by`` excludes spells and deaths recorded after that date.
    With ``allow_absent``, a year missing from the address lookup gets no areas instead of failing.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        years: Years = STUDY_YEARS,
        mapping: DataFrame | None = None,
        editions: Mapping[int, Edition] | None = None,
        recorded_by: date | None = None,
        allow_absent: bool = False,
    ):
        validate_years(years)
        self.spark = spark
        self.data_dir = data_dir
        self.years = sorted(years)
        self.income_years = income_years(self.years)
        self.editions = {
            year: e for year, e in (editions or {}).items() if year in years
        }
        if missing := [
            str(year) for year, e in self.editions.items() if not exists(spark, e.path)
        ]:
            raise MissingDeliveryError(
                f"the address edition for {', '.join(missing)} doesn't exist"
            )
        self._recorded_by = recorded_by
        self._allow_absent = allow_absent
        self._given_mapping = mapping
        self._households: dict[tuple[int, ...], DataFrame] = {}

    def register(self, name: str) -> DataFrame:
        """Read a full register, applying the ``recorded_by`` cutoff where applicable."""
        df = read_register(self.spark, self.data_dir, name)
        if self._recorded_by and "recorded_on" in df.columns:
            return df.filter(df.recorded_on <= self._recorded_by)
        return df

    def yearly(self, name: str) -> DataFrame:
        """Read a yearly register's deliveries for the study years."""
        return read_register(self.spark, self.data_dir, name, self.years)

    @cached_property
    def spells(self) -> DataFrame:
        return self.register("address_spells")

    @cached_property
    def object_areas(self) -> DataFrame:
        return read_object_areas(
            self.spark, self.data_dir, self.years, self._allow_absent
        )

    @cached_property
    def mapping(self) -> DataFrame:
        """``id`` and ``label`` of every person registered in any year."""
        if self._given_mapping is not None:
            return self._given_mapping
        return build_mapping(self.yearly("persons"))

    @cached_property
    def people(self) -> DataFrame:
        """Distinct labels in the mapping. Avoids the ranking step when ids are not needed."""
        if self._given_mapping is not None:
            return self._given_mapping.select("label")
        return self.yearly("persons").select("label").distinct()

    @cached_property
    def activity(self) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS["address_spells"])
        editions = [
            (
                reader.parquet(edition.path),
                [y for y, e in self.editions.items() if e == edition],
            )
            for edition in set(self.editions.values())
        ]
        return compute_activity_years(
            self.spells, self.register("deaths"), self.years, editions
        )

    @cached_property
    def tracked_people(self) -> DataFrame:
        """Each person's ``label`` and ``active_years`` bitmask."""
        return with_active_years(self.people, self.activity)

    @cached_property
    def tracked_ids(self) -> DataFrame:
        """``tracked_people`` with their ``id``."""
        return with_active_years(self.mapping, self.activity)

    @cached_property
    def active(self) -> DataFrame:
        """``year`` and ``label`` of the active people."""
        return explode_year_bitmask(self.tracked_people, "active_years", self.years)

    @cached_property
    def person_records(self) -> DataFrame:
        """One typed record per year and registered person, including inactive people."""
        return parse_persons(self.yearly("persons"))

    @cached_property
    def residents(self) -> DataFrame:
        """Active people left-joined to that year's person record, with nulls where unmatched."""
        return join_attributes(self.active, [self.person_records])

    @cached_property
    def base(self) -> DataFrame:
        persons = self.yearly("persons")
        parent_links = self.register("parent_links")
        return build_base(self.tracked_ids, persons, parent_links, self.years)

    def households(self, years: Years) -> DataFrame:
        """Return ``year``, ``id`` and ``household`` for every person with a household tie."""
        if (cache_key := tuple(years)) not in self._households:
            ties = filter_years(self.register("network_ties"), years)
            self._households[cache_key] = find_households(ties, self.mapping)
        return self._households[cache_key]

    def members(self, years: Years) -> DataFrame:
        """Return ``year``, ``id``, ``label`` and ``household`` for every active person."""
        active = explode_year_bitmask(self.tracked_ids, "active_years", years)
        return with_household(active, self.households(years))

    @cached_property
    def earners(self) -> DataFrame:
        return get_main_earners(
            filter_years(self.register("household_incomes"), self.income_years)
        )

    @cached_property
    def earning_members(self) -> DataFrame:
        """``members`` for the income years, with ``is_earner`` and ``earner_income``."""
        return with_earner(self.members(self.income_years), self.earners)

    @cached_property
    def shared_income(self) -> DataFrame:
        """One row per person and income year, with ``household`` and ``household_income``."""
        years = self.income_years
        return assign_household_income(
            self.tracked_ids, self.households(years), self.earners, years
        )

    def ranked_with_earners(self) -> DataFrame:
        """Return ``ranked_income`` with the number of ``earners`` per household, for reporting."""
        years = self.income_years
        household_income = assign_household_income(
            self.tracked_ids,
            self.households(years),
            self.earners,
            years,
            count_earners=True,
        )
        return rank_household_income(household_income)

    @cached_property
    def ranked_income(self) -> DataFrame:
        """``shared_income`` with ``household_income_percentile``."""
        return rank_household_income(self.shared_income)

    @cached_property
    def income(self) -> DataFrame:
        personal_income = filter_years(
            self.register("personal_incomes"), self.income_years
        )
        return build_income(self.ranked_income, personal_income)

    @cached_property
    def education(self) -> DataFrame:
        return read_education(self.spark, self.data_dir, self.years)

    @cached_property
    def locations(self) -> DataFrame:
        return build_locations(self.spells, self.object_areas, self.years)

    @cached_property
    def home_spells(self) -> DataFrame:
        return find_home_spells(self.spells, self.years)

    @cached_property
    def homes(self) -> DataFrame:
        return build_homes(self.home_spells, self.object_areas, self.years)

    def active_homes(self, person_key: str = "label") -> DataFrame:
        """Return ``homes`` for active people, keyed by ``label`` or ``id``."""
        activity = self.tracked_ids if person_key == "id" else self.tracked_people
        spells = restrict_to_active_years(self.home_spells, activity)
        return build_homes(spells, self.object_areas, self.years, person_key)

    def active_addresses(self, person_key: str = "label") -> DataFrame:
        """Return the ``active_homes`` with a complete address, skipping the area code lookup."""
        activity = self.tracked_ids if person_key == "id" else self.tracked_people
        spells = restrict_to_active_years(self.home_spells, activity).dropna(
            subset=ADDRESS
        )
        return explode_year_bitmask(spells, "home_years", self.years).select(
            "year", person_key, *ADDRESS
        )

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        return build_neighbourhoods(self.yearly("area_shapes"))

    @cached_property
    def municipalities(self) -> DataFrame:
        return build_municipalities(self.yearly("municipality_sheets"))

    @cached_property
    def codebook(self) -> DataFrame:
        return build_codebook(
            self.yearly("municipality_sheets"), self.yearly("code_lists")
        )

    @cached_property
    def panel(self) -> DataFrame:
        """The wide node table for all study years."""
        return combine_stages(
            self.base,
            self.income,
            self.education,
            self.homes,
            self.neighbourhoods,
            self.municipalities,
        )


def read_education(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    periods: Sequence[CodingPeriod] = CODING_PERIODS,
) -> DataFrame:
    """Build the education table for ``years``, or for every year in the register if ``None``."""
    columns = list(dict.fromkeys(period.column for period in periods))
    records = read_register(
        spark, data_dir, "education_records", years, text_columns=columns
    )
    crosswalk = build_crosswalk(read_register(spark, data_dir, "code_lists"))
    return build_education(records, crosswalk, periods)
