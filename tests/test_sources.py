"""Tests for ingestion and exports. All files are synthetic, and some are deliberately malformed."""

import gzip
import json
from datetime import date

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from rollbook import cli
from rollbook.network.layers import Network
from rollbook.operators.schema import MissingColumnError, create_inline_table
from rollbook.sources import exports, ingest, totals
from rollbook.sources.catalog import (
    AmbiguousDeliveryError,
    Catalog,
    find_by_filename_year,
)
from rollbook.sources.delimited import Delivery, MissingDeliveryError
from rollbook.sources.layouts import LAYOUTS
from rollbook.sources.registers import read_register
from rollbook.sources.statfiles import scan_stat_files
from tests.registers import NAN, rectangle
from tests.support import rows

PERSON_HEADER = (
    "RINPERSOON,GBAGESLACHT,GBAGEBOORTEJAAR,GBAGENERATIE,GBAAANTALOUDERSBUITENLAND"
)
TIE_HEADER = "RINPERSOONS,RINPERSOON,RINPERSOONRELATIE,RELATIE"
INCOME_HEADER = "RINPERSOONHKW,INHGESTINKH,INHP100HGEST"


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that writes one CSV file per year and loads the files into a register."""

    def write_and_load(register: str, csv_by_year: dict[int, str], years=None):
        for year, text in csv_by_year.items():
            (tmp_path / f"{year}.csv").write_text(text)
        catalog = Catalog(Delivery(f"{tmp_path}/{{year}}.csv"))
        return ingest.load_yearly(
            spark, register, catalog, years or list(csv_by_year), str(tmp_path)
        )

    return write_and_load


def test_reads_each_year_with_its_own_csv_dialect(spark, tmp_path):
    reversed_header = ";".join(reversed(PERSON_HEADER.lower().split(",")))
    files = {
        "2009.csv": f'﻿{PERSON_HEADER}\n007, 1 ,01980,"a,""b",\n'.encode(),
        "2010.csv": b"the override must win",
        "other name.gz": gzip.compress(
            f"{reversed_header};extra\r\n2;1;1990;2;8;x\r\n".encode()
        ),
        "2011.csv": f"{PERSON_HEADER}\n9,é,,,\n".replace(",", "\t").encode("latin1"),
        "2012.csv": f'{PERSON_HEADER}\r\n10,"two\nlines",,,0\r\n'.encode(),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    catalog = Catalog.from_settings(
        {
            "path": f"{tmp_path}/{{year}}.csv",
            "years": {
                "2010": {"path": f"{tmp_path}/other name.gz", "separator": ";"},
                "2011": {"separator": "\t", "encoding": "latin"},
                "2012": {"multiline": True},
            },
        }
    )
    loaded_df = ingest.load_yearly(
        spark, "persons", catalog, range(2009, 2013), str(tmp_path)
    )
    assert rows(loaded_df) == [
        (2009, 7, " 1 ", "01980", 'a,"b', None),
        (2010, 8, "2", "1990", "1", "2"),
        (2011, 9, "é", None, None, None),
        (2012, 10, "two\nlines", None, None, "0"),
    ]


def test_error_message_identifies_missing_year_or_column(load):
    with pytest.raises(MissingDeliveryError, match="2016"):
        load("persons", {2015: PERSON_HEADER}, years=[2015, 2016])
    with pytest.raises(MissingColumnError, match="2015.csv has no column GBAGENERATIE"):
        load("persons", {2015: PERSON_HEADER.replace("GBAGENERATIE", "GEN")})


@pytest.mark.parametrize("line", ["R,x1,2,401", "R,1,2,family"])
def test_load_fails_on_non_numeric_tie(load, line):
    with pytest.raises(Exception, match="is not a valid"):
        load("network_ties", {2015: f"{TIE_HEADER}\n{line}"})


def test_reloading_a_year_overwrites_only_its_partition(spark, load, tmp_path):
    load(
        "network_ties", {year: f"{TIE_HEADER}\nR,1,,401" for year in (2014, 2015, 2016)}
    )
    load("network_ties", {2015: f"{TIE_HEADER}\nR,5,6,", 2016: TIE_HEADER})
    stored_df = read_register(spark, str(tmp_path), "network_ties")
    assert rows(stored_df) == [(1, None, 401, 2014), (5, 6, None, 2015)]


def test_row_numbers_follow_file_order_across_splits(load, settings):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    lines = "\n".join(f"{n},1,1" for n in range(300, 0, -1))
    loaded_df = load("household_incomes", {2015: f"{INCOME_HEADER}\n{lines}"})
    assert [row[1] for row in rows(loaded_df, "row_no", "label_hkw")] == list(
        range(300, 0, -1)
    )


def test_cumulative_register_editions_require_separate_directories(spark, tmp_path):
    catalog = Catalog(Delivery(f"{tmp_path}/deaths{{year}}.csv"))
    for year in (2022, 2023):
        (tmp_path / f"deaths{year}.csv").write_text(
            f"RINPERSOON,GBADatumOverlijden\n1,{year}0100"
        )
        folder = f"{tmp_path}/{year}"
        edition = date(year, 5, 1)
        stored_df = ingest.load_cumulative(spark, "deaths", catalog, edition, folder)
        assert rows(stored_df) == [(1, f"{year}0100", edition)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.load_cumulative(spark, "deaths", catalog, date(2022, 5, 1), folder)
    assert rows(read_register(spark, folder, "deaths")) == [
        (1, "20230100", date(2023, 5, 1))
    ]


def test_discovers_deliveries_by_filename(spark, tmp_path):
    folder = tmp_path / "INHA2024"
    folder.mkdir()
    (folder / "INHA2015TABV2").write_text(f"{INCOME_HEADER}\n1,5,5\n1,6,6\n2,,")
    (folder / "INHA2016TABV2").write_text(INCOME_HEADER)
    for ignored_name in (
        "INHA_notes",
        "INHA2011_2023TAB",
        "INHA20150101",
        "inha2015",
        "2015",
    ):
        (folder / ignored_name).write_text("not a delivery")
    assert rows(totals.inventory_income_deliveries(spark, str(folder))) == [
        ("INHA", 2015, "INHA2015TABV2", 3, 2),
        ("INHA", 2016, "INHA2016TABV2", 0, 0),
    ]
    (folder / "INHA2015TABV3").write_text(INCOME_HEADER)
    with pytest.raises(AmbiguousDeliveryError, match="INHA2015TABV2 and INHA2015TABV3"):
        find_by_filename_year(spark, str(folder), "INHA")


def test_preserves_raw_codes_from_single_and_split_stata_files(spark, tmp_path):
    incomes_pdf = pd.DataFrame(
        {
            "INPSECJ": [99, 11, 11],
            "unused": ["R", "R", "R"],
            "rinpersoon": ["09900000017", "5", "5"],
            "INPBELI": [9999999999.0, NAN, -3.0],
            "INPP100PBRUT": [-1, NAN, 2],
        }
    )
    for name, part_pdf in {
        "2015/a": incomes_pdf,
        "2016/a": incomes_pdf[:1],
        "2016/b c": incomes_pdf[1:],
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        labels = {"INPSECJ": {99: "unknown"}}
        part_pdf.to_stata(
            tmp_path / f"{name}.dta", write_index=False, value_labels=labels
        )
    catalog = Catalog(Delivery(f"{tmp_path}/{{year}}"))
    loaded_df = ingest.load_yearly(
        spark, "personal_incomes", catalog, [2015, 2016], str(tmp_path)
    )
    expected = [
        (5, None, None, 11),
        (5, -3.0, 2, 11),
        (9900000017, 9999999999.0, -1, 99),
    ]
    assert rows(loaded_df) == [
        (year, *row) for year in (2015, 2016) for row in expected
    ]


@pytest.mark.parametrize("content", [b"", b"not a Stata file"])
def test_unreadable_file_error_includes_path(spark, tmp_path, content):
    (tmp_path / "broken.dta").write_bytes(content)
    with pytest.raises(Exception, match="cannot read .*broken.dta"):
        scan_stat_files(spark, {2015: str(tmp_path)}, LAYOUTS["deaths"]).collect()


def test_supports_custom_decoder_per_file_format(spark, tmp_path):
    shape = [[rectangle(0, 0, 1, 1)]]
    columns = {
        "BU_CODE": ["BU1", ""],
        "bu_naam ": ["a", "b"],
        "geometry": [shape, None],
    }
    decoded_pdf = pd.DataFrame(columns)
    (tmp_path / "map.gpkg").touch()
    decoders = {".gpkg": lambda path, requested_columns: [decoded_pdf]}
    layout = LAYOUTS["area_shapes"]
    shapes_df = scan_stat_files(spark, {2015: str(tmp_path)}, layout, decoders=decoders)
    assert rows(shapes_df) == [
        (2015, None, None, "b", None),
        (2015, None, "BU1", "a", shape),
    ]


def test_codebook_includes_region_sheet_value_labels(spark, tmp_path):
    labelled_pdf = pd.DataFrame(
        {"Gemeente": [363, 14], "provincie": [27, 20], "other": [1.5, NAN]}
    )
    labels = {
        "Gemeente": {363: "Waterdam"},
        "provincie": {27: "Noordrand", 20: "Fryslân"},
    }
    labelled_pdf.to_stata(
        tmp_path / "2015.dta", write_index=False, value_labels=labels, version=118
    )
    names_pdf = pd.DataFrame(
        {"gemeentencode": ["0363", ""], "gemeentennaam": ["Waterstad", "Note"]}
    )
    names_pdf.to_stata(tmp_path / "2019.dta", write_index=False)
    (tmp_path / "kinds.csv").write_text(
        "layer_id,layer,label,group\n32,401,housemate,household"
    )

    data_dir, years = str(tmp_path), [2015, 2019]
    layer_catalog = Catalog(Delivery(f"{data_dir}/kinds.csv"))
    ingest.load_code_list(spark, "layer", layer_catalog, date(2024, 1, 1), data_dir)
    ingest.load_region_sheets(
        spark, Catalog(Delivery(f"{data_dir}/{{year}}.dta")), years, data_dir
    )
    assert rows(Network(spark, data_dir, years).catalog) == [
        (401, "housemate", "household", 2**32)
    ]
    assert rows(Network(spark, data_dir, years).codebook) == [
        (2015, "gemeente_code", "GM0014", None),
        (2015, "gemeente_code", "GM0363", "Waterdam"),
        (2015, "provincie", "20", "Fryslân"),
        (2015, "provincie", "27", "Noordrand"),
        (2019, "gemeente_code", "GM0363", "Waterstad"),
    ]


def test_region_sheets_are_loaded_from_csv(spark, tmp_path):
    header = 'gemeentencode,gemeentennaam,"a\nb",Note,note'
    (tmp_path / "2019.csv").write_text(
        f'{header}\n0363,"Dé ""Dam"", oost", 1.0 ,,x\n,,,,\n'
    )
    catalog = Catalog(Delivery(f"{tmp_path}/{{year}}.csv", multiline=True))
    loaded_df = ingest.load_region_sheets(spark, catalog, [2019], str(tmp_path))
    first_row, blank_row = (
        list(map(tuple, row.cells)) for row in loaded_df.orderBy("row_no").collect()
    )
    assert first_row[:2] == [
        ("gemeentencode", "0363"),
        ("gemeentennaam", 'Dé "Dam", oost'),
    ]
    assert first_row[2:] == [("a\nb", " 1.0 "), ("Note", None), ("note", "x")]
    assert [cell for _, cell in blank_row] == [None] * 5
    municipalities_df = Network(spark, str(tmp_path), [2019]).municipalities
    assert rows(municipalities_df, "gemeente_code") == [("GM0363",)]


def test_long_header_is_not_truncated(load):
    loaded_df = load("network_ties", {2015: f"{'x' * 70_000},{TIE_HEADER}\n,R,1,2,401"})
    assert rows(loaded_df) == [(2015, 1, 2, 401)]


def test_load_incomes_command_discovers_and_loads_deliveries(spark, tmp_path):
    earners = {
        "RINPERSOONHKW": ["7", "7"],
        "INHGESTINKH": [9.0, 1.0],
        "INHP100HGEST": [5, 5],
    }
    pd.DataFrame(earners).to_stata(tmp_path / "INHA2015TABV2.dta")
    data_dir = tmp_path / "registers"
    command = f"load-incomes --delivery-dir {tmp_path} --years 2015 --data-dir {data_dir}".split()
    with pytest.raises(MissingDeliveryError, match="no INPA delivery for 2015"):
        cli.main(command)
    assert not data_dir.exists()
    (tmp_path / "INPA2015TABV1.csv").write_text(
        "RINPERSOON,INPBELI,INPP100PBRUT,INPSECJ\n7,3,2,11"
    )
    cli.main(command)
    study = Network(spark, str(data_dir), [2015])
    assert rows(study.earners) == [(2015, 7, True, 1.0)]
    assert rows(
        study.yearly("personal_incomes"), "label", "individual_income_gross"
    ) == [(7, 3.0)]


def make_geojson_feature(
    row_no: int | None, geometry_type: str | None, coordinates, **properties
) -> str:
    geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
    return json.dumps(
        {"properties": {"ROW_NO": row_no, **properties}, "geometry": geometry}
    )


def load_features(spark, folder, *lines):
    (folder / "2015.jsonl").write_text("\n".join(lines))
    catalog = Catalog(Delivery(f"{folder}/{{year}}.jsonl"))
    return ingest.load_shapes(spark, catalog, [2015], str(folder))


def test_preserves_polygon_and_multipolygon_coordinates(spark, tmp_path):
    polygon = [rectangle(0.1 + 0.2, 1e-7, 155000.123456789, 2)]
    loaded_df = load_features(
        spark,
        tmp_path,
        make_geojson_feature(
            1, "MultiPolygon", [polygon, polygon], STATCODE="BU1", BU_NAAM='Ë "x"'
        ),
        make_geojson_feature(2, "Polygon", polygon, BU_CODE="BU2"),
        make_geojson_feature(3, None, None),
    )
    assert rows(loaded_df) == [
        (1, 2015, "BU1", None, 'Ë "x"', [polygon, polygon]),
        (2, 2015, None, "BU2", None, [polygon]),
        (3, 2015, None, None, None, None),
    ]


def test_features_without_row_numbers_use_first_non_null_name(spark, tmp_path):
    names = [None, "Zuid", "Ander"]
    lines = [
        make_geojson_feature(None, None, None, STATCODE="BU1", BU_NAAM=name)
        for name in names
    ]
    load_features(spark, tmp_path, *lines)
    assert rows(Network(spark, str(tmp_path), [2015]).neighbourhoods, "buurt_name") == [
        ("Zuid",)
    ]


@pytest.mark.parametrize(
    "line",
    [
        '{"properties": {',
        make_geojson_feature(1, "Point", [1, 2]),
        make_geojson_feature(1, "Polygon", [1, 2]),
    ],
)
def test_load_fails_on_malformed_feature(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|not a polygon"):
        load_features(spark, tmp_path, line)


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [None, "", " ", " a ", "a,b", '"q"', '""', "x\ny", "x\r\ny"]
    texts += ["é€\\", "#c", "\\N", "null"]
    df = create_inline_table(
        spark, [(text, n) for n, text in enumerate(texts)], "v string, n int"
    )
    exports.write_csv_gz(df, str(tmp_path))
    assert rows(exports.read_csv_gz(spark, str(tmp_path), "v string, n int")) == rows(
        df
    )
    with pytest.raises(Exception, match="header"):
        exports.read_csv_gz(spark, str(tmp_path), "w string, n int").collect()
