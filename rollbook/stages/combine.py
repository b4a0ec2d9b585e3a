"""The wide node table: all stages joined into one row per year and person."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_attributes, enrich_dimensions
from rollbook.operators.schema import cast_matching
from rollbook.session import task_count
from rollbook.years import year_array_sql

INCOME_COLUMNS = {
    "household_income": "bigint",
    "household_income_percentile": "bigint",
    "individual_income_gross": "bigint",
    "individual_income_percentile": "bigint",
    "socioeconomic_situation": "int",
}
NODE_COLUMNS = {
    "label": "bigint",
    "id": "bigint",
    "active": "boolean",
    "gender": "tinyint",
    "birth_year": "smallint",
    "migrant_generation": "tinyint",
    "number_of_parents_from_abroad": "int",
    "missing_mother": "tinyint",
    "missing_father": "tinyint",
    **INCOME_COLUMNS,
    "educ_weight": "double",
    "educ_level": "string",
    "household_change_year": "smallint",
    "gemeente_code": "string",
    "wijk_code": "string",
    "buurt_code": "string",
    "buurt_centroid_x": "double",
    "buurt_centroid_y": "double",
    "buurt_centroid_lat": "double",
    "buurt_centroid_lon": "double",
    "buurt_eff_r": "double",
    "landsdeel": "int",
    "provincie": "int",
    "coropgebied": "int",
    "stedgem": "int",
}

# Gzip files aren't splittable, so rows per part file are capped. Smaller parts, down to the lower
# bound, are used when tasks would otherwise be idle.
_MOST_ROWS_PER_PART = 5_000_000
_LEAST_ROWS_PER_PART = 20_000


class InvalidPanelError(RuntimeError):
    """The joined table does not have exactly one row per person and year."""


def node_columns(with_income: bool = True) -> dict[str, str]:
    return {
        c: dtype
        for c, dtype in NODE_COLUMNS.items()
        if with_income or c not in INCOME_COLUMNS
    }


def node_schema(with_income: bool = True) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in node_columns(with_income).items()
    )


def combine_stages(
    base: DataFrame,
    income: DataFrame | None,
    education: DataFrame,
    homes: DataFrame,
    neighbourhoods: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Join the stage outputs. The income columns are omitted if ``income`` is ``None``."""
    return with_areas(
        join_people(base, income, education, homes), neighbourhoods, municipalities
    )


def join_people(
    base: DataFrame, income: DataFrame | None, education: DataFrame, homes: DataFrame
) -> DataFrame:
    """Join the person-level stages. Incomes are truncated only here, after percentile ranking."""
    income_dfs = [] if income is None else [cast_matching(income, "income", "bigint")]
    people = join_attributes(base, [*income_dfs, education, homes])
    return people.select(
        "year", *[column for column in NODE_COLUMNS if column in people.columns]
    )


def with_areas(
    people: DataFrame, neighbourhoods: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Join the area dimensions to the ``join_people`` output and cast to the published schema."""
    nodes = enrich_dimensions(
        people, {"buurt_code": neighbourhoods, "gemeente_code": municipalities}
    )
    columns = node_columns(with_income="household_income" in people.columns)
    return nodes.selectExpr(
        "year", *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in columns.items()]
    )


def repartition_by_id_range(
    panel: DataFrame, person_count: int, years: list[int]
) -> DataFrame:
    """Repartition a complete panel into equal ranges of year and id.

    Dense ids determine each row's position, which avoids Spark's range-partitioning sampling pass.
    """
    row_count = person_count * len(years)
    parallelism = min(
        task_count(panel.sparkSession), row_count // _LEAST_ROWS_PER_PART + 1
    )
    num_partitions = max(math.ceil(row_count / _MOST_ROWS_PER_PART), parallelism)
    rows_per_partition = row_count // num_partitions + 1
    row_index_sql = f"(array_position({year_array_sql(sorted(years))}, year) - 1) * {person_count}L + id"
    partition_id = F.expr(f"int(({row_index_sql}) div {rows_per_partition})")
    return panel.repartitionById(num_partitions, partition_id)


def validate_one_row_per_person(
    panel: DataFrame, person_count: int, years: list[int]
) -> None:
    """Raise ``InvalidPanelError`` unless each year has ``person_count`` rows with unique ids."""
    # Dense ids pack into bitmaps of 32,768 each, so an exact distinct count shuffles very little.
    counts = (
        panel.groupBy("year", F.expr("bitmap_bucket_number(id)"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(
                "bitmap_count(bitmap_construct_agg(bitmap_bit_position(id))) AS ids"
            ),
        )
        .groupBy("year")
        .agg(F.sum("rows"), F.sum("ids"))
    )
    counts_by_year = {
        year: (row_count, id_count) for year, row_count, id_count in counts.collect()
    }
    for year in years:
        row_count, id_count = counts_by_year.get(year, (0, 0))
        if not row_count == id_count == person_count:
            raise InvalidPanelError(
                f"{year} has {row_count} rows for {id_count} of {person_count} people"
            )
