"""Catalog of yearly delivery paths and formats. Format drift is handled through configuration."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.schema import create_inline_table
from rollbook.sources.delimited import Delivery, MissingDeliveryError, scan_delimited
from rollbook.sources.files import exists, list_names
from rollbook.sources.layouts import Layout, layout_to_ddl
from rollbook.sources.statfiles import scan_stat_files, find_stat_deliveries
from rollbook.years import Years


class AmbiguousDeliveryError(ValueError):
    """Raised when a directory contains multiple deliveries of a dataset for the same year."""


@dataclass(frozen=True)
class Catalog:
    """A default delivery (``usual``), whose path may contain ``{year}``, and per-year overrides."""

    usual: Delivery
    overrides: Mapping[int, Mapping[str, str | bool]] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, settings: Mapping) -> "Catalog":
        """Parse settings like ``{"path": "{year}.csv", "years": {"2017": {"separator": ";"}}}``."""
        defaults = {key: value for key, value in settings.items() if key != "years"}
        overrides = {
            int(year): options for year, options in settings.get("years", {}).items()
        }
        return cls(Delivery(**defaults), overrides)

    def delivery(self, year: int) -> Delivery:
        resolved = replace(self.usual, **self.overrides.get(year, {}))
        return replace(resolved, path=resolved.path.replace("{year}", str(year)))

    def deliveries(self, spark: SparkSession, years: Years) -> dict[int, Delivery]:
        """Return each year's delivery, or raise ``MissingDeliveryError`` listing those missing."""
        by_year = {year: self.delivery(year) for year in years}
        if missing := [
            f"{y} ({d.path})" for y, d in by_year.items() if not exists(spark, d.path)
        ]:
            raise MissingDeliveryError(f"no delivery for {', '.join(missing)}")
        return by_year


def scan_yearly(
    spark: SparkSession,
    catalog: Catalog,
    layout: Layout,
    years: Years,
    with_file_order: bool = False,
) -> DataFrame:
    """Read and union the deliveries for ``years``, each in its own format and dialect."""
    deliveries = catalog.deliveries(spark, years)
    stat_deliveries = find_stat_deliveries(spark, deliveries)
    tables = (
        [scan_stat_files(spark, stat_deliveries, layout, with_file_order)]
        if stat_deliveries
        else []
    )
    tables += [
        scan_delimited(spark, delivery, layout, with_file_order).selectExpr(
            f"{year} AS year", "*"
        )
        for year, delivery in deliveries.items()
        if year not in stat_deliveries
    ]
    return reduce(DataFrame.union, tables)


def find_by_filename_year(
    spark: SparkSession, folder: str, token: str, years: Years | None = None
) -> dict[int, str]:
    """Map each year to the name in ``folder`` with ``token`` and exactly one four-digit group."""
    filenames: dict[int, str] = {}
    for name in list_names(spark, folder):
        match re.findall("[0-9]{4}", name):
            case [digits] if token in name and (years is None or int(digits) in years):
                if (existing := filenames.setdefault(int(digits), name)) != name:
                    raise AmbiguousDeliveryError(
                        f"both {existing} and {name} are {token} for {digits}"
                    )
    return filenames


def scan_by_filename_year(
    spark: SparkSession, folder: str, token: str, layout: Layout, separator: str = ","
) -> DataFrame:
    """Read and union the deliveries matched by ``find_by_filename_year``."""
    years = sorted(find_by_filename_year(spark, folder, token))
    if not years:
        return create_inline_table(spark, [], f"year int, {layout_to_ddl(layout)}")
    catalog = catalog_by_filename(spark, folder, token, years, separator)
    return scan_yearly(spark, catalog, layout, years)


def catalog_by_filename(
    spark: SparkSession, folder: str, token: str, years: Years, separator: str = ","
) -> Catalog:
    """Build a catalog from filenames. Raises ``MissingDeliveryError`` if any year has no match."""
    filenames = find_by_filename_year(spark, folder, token, years)
    if missing := [str(year) for year in years if year not in filenames]:
        raise MissingDeliveryError(
            f"{folder} has no {token} delivery for {', '.join(missing)}"
        )
    overrides = {year: {"path": f"{folder}/{name}"} for year, name in filenames.items()}
    return Catalog(Delivery(folder, separator), overrides)
