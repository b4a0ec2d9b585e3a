"""Control totals for checking that deliveries are complete."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.schema import create_inline_table
from rollbook.sources.catalog import find_by_filename_year, scan_by_filename_year
from rollbook.sources.layouts import LAYOUTS

# Maps each filename token to its income register.
INCOME_TOKENS = {"INPA": "personal_incomes", "INHA": "household_incomes"}


def value_counts(registers: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows`` for each ``value`` of each string ``variable``, per register and year."""
    unpivoted_dfs = []
    for name, df in registers.items():
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        year_sql = "year" if "year" in df.columns else "int(NULL) AS year"
        tagged = df.selectExpr(f"'{name}' AS register", year_sql, *string_cols)
        unpivoted_dfs.append(
            tagged.unpivot(["register", "year"], string_cols, "variable", "value")
        )
    values = reduce(DataFrame.union, unpivoted_dfs)
    return values.groupBy(*values.columns).agg(F.expr("count(*) AS rows"))


def tie_totals(ties: DataFrame) -> DataFrame:
    """Count rows, null targets, and distinct source and target labels per year and layer."""
    return (
        ties.selectExpr(
            "year", "layer", "posexplode(array(source_label, target_label))"
        )
        .groupBy("year", "layer", F.expr("col AS label"))
        .agg(
            F.expr("count_if(pos = 0) AS sent"), F.expr("count_if(pos = 1) AS received")
        )
        .groupBy("year", "layer")
        .agg(
            F.expr("sum(sent) AS tie_rows"),
            F.expr("sum(IF(label IS NULL, received, 0)) AS null_targets"),
            F.expr("count_if(label IS NOT NULL AND sent > 0) AS sources"),
            F.expr("count_if(label IS NOT NULL AND received > 0) AS targets"),
        )
    )


def shape_extents(shapes: DataFrame) -> DataFrame:
    """Return the polygon, ring and vertex counts and the bounding box of each shape row."""
    bounds = [
        f"array_{agg}(transform(points, v -> v[{index}])) AS {agg}_{axis}"
        for agg in ("min", "max")
        for index, axis in enumerate("xy")
    ]
    return shapes.withColumn("points", F.expr("flatten(flatten(shape))")).selectExpr(
        "row_no",
        "year",
        "coalesce(statcode, bu_code) AS buurt_code",
        "buurt_name",
        "coalesce(array_size(shape), 0) AS polygons",
        "coalesce(array_size(flatten(shape)), 0) AS rings",
        "coalesce(array_size(points), 0) AS vertices",
        *bounds,
    )


def inventory_income_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the income deliveries in ``folder``, matched by filename, with row and person counts.

    A header-only delivery is listed with zero counts.
    """
    deliveries, income_dfs = [], []
    for token, register in INCOME_TOKENS.items():
        layout = LAYOUTS[register]
        deliveries += [
            (token, *entry)
            for entry in find_by_filename_year(spark, folder, token).items()
        ]
        income_dfs.append(
            scan_by_filename_year(spark, folder, token, layout).selectExpr(
                f"'{token}' AS dataset", "year", f"{layout[0].name} AS label"
            )
        )
    counts = (
        reduce(DataFrame.union, income_dfs)
        .groupBy("dataset", "year")
        .agg(F.expr("count(*) AS row_count"), F.expr("count(DISTINCT label) AS people"))
    )
    inventory = create_inline_table(
        spark, deliveries, "dataset string, year int, delivery string"
    )
    return inventory.join(counts, ["dataset", "year"], "left").fillna(0)
