"""Region codes and names per municipality, parsed from sheets with schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import AREA_LEVELS, prefix_code, strip_code_prefix
from rollbook.operators.joins import skew_join
from rollbook.operators.keys import get_latest_per_key

# Header prefixes that identify each variable in every layout, and suffixes that identify name
# columns. Matching ignores case and surrounding spaces.
HEADER_PREFIXES = {
    "gemeente_code": "gemeente",
    "landsdeel": "landsde",
    "provincie": "provincie",
    "coropgebied": "corop",
    "stedgem": "sted",
}
NAME_SUFFIXES = ("naam", "omschrijving")
# Earlier sheets hold only codes; their names are in the code lists.
FIRST_SHEET_NAMES_YEAR = 2019

VARIABLES = list(HEADER_PREFIXES)
MUNICIPALITY_SCHEMA = """
    gemeente_code string, landsdeel int, provincie int, coropgebied int, stedgem int"""


def read_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Extract each variable's numeric code and ``<variable>_name`` from rows with a municipality."""
    is_name_sql = rf"c.heading RLIKE r'(?i)(?:{'|'.join(NAME_SUFFIXES)}) *\z'"
    first_cell_sql = (
        r"get(filter(cells, c -> c.heading RLIKE r'(?i)\A *{}' AND {}), 0).cell"
    )
    columns = []
    for variable, prefix in HEADER_PREFIXES.items():
        code = F.expr(first_cell_sql.format(prefix, f"NOT {is_name_sql}"))
        columns.append(strip_code_prefix(code).alias(variable))
        columns.append(
            F.expr(f"{first_cell_sql.format(prefix, is_name_sql)} AS {variable}_name")
        )
    return sheets.select("year", "row_no", *columns).filter("gemeente_code IS NOT NULL")


def build_municipalities(sheets: DataFrame) -> DataFrame:
    """Return the four region codes from the latest row per year and municipality."""
    parsed = read_sheet_rows(sheets).select("year", *VARIABLES, "row_no")
    latest = get_latest_per_key(parsed, ["year", "gemeente_code"], ["row_no"]).drop(
        "row_no"
    )
    return latest.withColumn("gemeente_code", _municipality_code("gemeente_code"))


def build_codebook(sheets: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return ``year``, ``variable``, ``code`` and ``caption`` for every code in the sheets."""
    join_keys = ["year", "variable", "number"]
    stack_args = ", ".join(
        f"'{variable}', {variable}, {variable}_name" for variable in VARIABLES
    )
    sheet_codes = (
        read_sheet_rows(sheets)
        .selectExpr(
            "*", f"stack({len(VARIABLES)}, {stack_args}) AS (variable, number, name)"
        )
        .select(*join_keys, "name", "row_no")
        .filter("number IS NOT NULL")
    )
    captions = code_lists.select(
        "year",
        F.col("list_name").alias("variable"),
        strip_code_prefix("code").alias("number"),
        "caption",
        "row_no",
    )
    code = F.when(F.expr("variable = 'gemeente_code'"), _municipality_code("number"))
    return (
        get_latest_per_key(sheet_codes, join_keys, ["row_no"])
        .join(get_latest_per_key(captions, join_keys, ["row_no"]), join_keys, "left")
        .select(
            "year",
            "variable",
            code.otherwise(F.expr("string(number)")).alias("code"),
            F.expr(f"IF(year >= {FIRST_SHEET_NAMES_YEAR}, name, caption) AS caption"),
        )
    )


def decode_labels(
    df: DataFrame, codebook: DataFrame, variables: list[str]
) -> DataFrame:
    """Add ``<variable>_name``, the readable name that each code had in the row's year."""
    input_cols = df.columns
    for variable in variables:
        name_lookup = codebook.filter(f"variable = '{variable}'").selectExpr(
            "year", "code AS _code", f"caption AS {variable}_name"
        )
        keyed = df.withColumn("_code", F.col(variable).cast("string"))
        df = skew_join(keyed, name_lookup, ["year", "_code"], "left")
    return df.select(*input_cols, *[f"{variable}_name" for variable in variables])


def _municipality_code(number_col: str) -> Column:
    return prefix_code(F.col(number_col), *AREA_LEVELS["gemeente_code"])
