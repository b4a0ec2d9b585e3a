"""Mappings from the supplier's columns to register columns. Columns are matched by name."""

from collections.abc import Sequence
from dataclasses import dataclass

from rollbook.sources.registers import area_column
from rollbook.years import Years


@dataclass(frozen=True)
class Field:
    """A register column and its source header. Optional fields may be missing from a delivery."""

    name: str
    data_type: str
    header: str
    optional: bool = False


Layout = Sequence[Field]

_LABEL = Field("label", "bigint", "RINPERSOON")
_OBJECT_TYPE = Field("object_type", "string", "SOORTOBJECTNUMMER")
_OBJECT_ID = Field("object_id", "string", "RINOBJECTNUMMER")

# Source column mappings for each register.
LAYOUTS: dict[str, Layout] = {
    "persons": (
        _LABEL,
        Field("gender", "string", "GBAGESLACHT"),
        Field("birth_year", "string", "GBAGEBOORTEJAAR"),
        Field("migrant_generation", "string", "GBAGENERATIE"),
        Field("number_of_parents_from_abroad", "string", "GBAAANTALOUDERSBUITENLAND"),
    ),
    "address_spells": (
        _LABEL,
        Field("valid_from", "string", "GBADATUMAANVANGADRESHOUDING"),
        Field("valid_to", "string", "GBADATUMEINDEADRESHOUDING"),
        _OBJECT_TYPE,
        _OBJECT_ID,
        Field("address_role", "string", "GBAFUNCTIEADRES"),
    ),
    "deaths": (_LABEL, Field("death_date", "string", "GBADatumOverlijden")),
    "parent_links": (
        _LABEL,
        Field("id_source", "string", "RINPERSOONS"),
        Field("mother_source", "string", "RINPERSOONSMa"),
        Field("father_source", "string", "RINPERSOONSpa"),
    ),
    "network_ties": (
        Field("source_label", "bigint", "RINPERSOON"),
        Field("target_label", "bigint", "RINPERSOONRELATIE"),
        Field("layer", "int", "RELATIE"),
    ),
    "household_incomes": (
        Field("label_hkw", "bigint", "RINPERSOONHKW"),
        Field("income_value", "double", "INHGESTINKH"),
        Field("income_percentile", "int", "INHP100HGEST"),
    ),
    "personal_incomes": (
        _LABEL,
        Field("individual_income_gross", "double", "INPBELI"),
        Field("individual_income_percentile", "int", "INPP100PBRUT"),
        Field("socioeconomic_situation", "int", "INPSECJ"),
    ),
    "education_records": (
        _LABEL,
        Field("legacy_code", "string", "OPLNRHB", optional=True),
        Field(
            "level_code_2016", "string", "OPLNIVSOI2016AGG4HBMETNIRWO", optional=True
        ),
        Field(
            "level_code_2021", "string", "OPLNIVSOI2021AGG4HBmetNIRWO", optional=True
        ),
        Field("educ_weight", "double", "GEWICHTHOOGSTEOPL"),
    ),
    "area_shapes": (
        Field("statcode", "string", "STATCODE", optional=True),
        Field("bu_code", "string", "BU_CODE", optional=True),
        Field("buurt_name", "string", "BU_NAAM"),
        Field("shape", "array<array<array<array<double>>>>", "geometry"),
    ),
}

# Source column mappings for the year-independent code lists.
CODE_LIST_LAYOUTS: dict[str, Layout] = {
    "course": (
        Field("code", "string", "OPLNR"),
        Field("maps_to", "string", "CTO2016V"),
    ),
    "course_class": (
        Field("code", "string", "CTO"),
        Field("maps_to", "string", "OPLNIVSOI2016AGG4HB"),
    ),
    "layer": (
        Field("code", "string", "layer"),
        Field("maps_to", "string", "group"),
        Field("caption", "string", "label"),
        Field("bit_no", "int", "layer_id"),
    ),
}


def object_areas_layout(years: Years) -> Layout:
    """Build the address lookup layout, with one area code column per year."""
    code_fields = [
        Field(area_column(year), "string", area_column(year)) for year in years
    ]
    return (_OBJECT_ID, _OBJECT_TYPE, *code_fields)


def layout_to_ddl(layout: Layout) -> str:
    return ", ".join(f"{field.name} {field.data_type}" for field in layout)
