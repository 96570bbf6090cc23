"""Inputs of a quality-control run, loaded on first use and shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sheetqc.operators.authority import orcid_authority, taxon_authority
from sheetqc.operators.schema import ColumnSpec, collect_specs, resolve_schema
from sheetqc.operators.validate import contexts_from
from sheetqc.session import prepare_session
from sheetqc.sources.catalogue import load_catalogue
from sheetqc.sources.tables import SHEETS, aliases_for, load_table


class LazyTables(Mapping):
    """A mapping whose values are built on first access and then kept."""

    def __init__(self, keys: list[str], build: Callable[[str], DataFrame]):
        self._keys = list(keys)
        self._build = build
        self._done: dict[str, DataFrame] = {}

    def __getitem__(self, key: str) -> DataFrame:
        if key not in self._keys:
            raise KeyError(key)
        if key not in self._done:
            self._done[key] = self._build(key)
        return self._done[key]

    def __iter__(self) -> Iterator[str]:
        return iter(self._keys)

    def __len__(self) -> int:
        return len(self._keys)


class Workspace:
    """Sheets, column catalogue and stored lookup responses of one workspace.

    Tables are read when a job first uses them, and derived tables (resolved
    schema, authorities, site contexts) are built once per workspace.
    """

    def __init__(self, spark: SparkSession, sheets: Mapping[str, DataFrame],
                 catalogue: Callable[[], DataFrame], taxon_pages: Callable[[], DataFrame] | None = None,
                 person_responses: Callable[[], DataFrame] | None = None):
        self.spark = spark
        self.sheets = sheets
        self._catalogue = catalogue
        self._taxon_pages = taxon_pages
        self._person_responses = person_responses

    @cached_property
    def catalogue(self) -> DataFrame:
        return self._catalogue()

    @cached_property
    def taxon_pages(self) -> DataFrame:
        return self._taxon_pages()

    @cached_property
    def person_responses(self) -> DataFrame:
        return self._person_responses()

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_schema(self.catalogue)

    @cached_property
    def specs(self) -> dict[str, list[ColumnSpec]]:
        return collect_specs(self.resolved)

    @cached_property
    def taxa(self) -> DataFrame:
        return taxon_authority(self.taxon_pages)

    @cached_property
    def persons(self) -> DataFrame:
        return orcid_authority(self.person_responses)

    @property
    def authorities(self) -> Mapping[str, DataFrame]:
        names = [n for n, src in (("taxon", self._taxon_pages), ("orcid", self._person_responses)) if src]
        return LazyTables(names, lambda n: self.taxa if n == "taxon" else self.persons)

    def contexts(self, sheets: Mapping[str, DataFrame] | None = None) -> Mapping[str, DataFrame]:
        """Habitat -> per-site context, built from the observatory sheets when first used."""
        sheets = self.sheets if sheets is None else sheets
        by_habitat = {SHEETS[a].habitat: a for a in sheets if SHEETS[a].tab == "observatory"}
        return LazyTables(list(by_habitat), lambda h: contexts_from({by_habitat[h]: sheets[by_habitat[h]]})[h])

    def select(self, tabs: tuple[str, ...] | None = None, habitat: str = "all",
               sheets: Mapping[str, DataFrame] | None = None) -> Mapping[str, DataFrame]:
        sheets = self.sheets if sheets is None else sheets
        keys = [
            a for a in sheets
            if (tabs is None or SHEETS[a].tab in tabs) and (habitat == "all" or SHEETS[a].habitat == habitat)
        ]
        return LazyTables(keys, lambda a: sheets[a])


def open_workspace(spark: SparkSession, data_dir: str, habitat: str = "all",
                   catalogue: str = "logsheet_catalogue", taxon_pages: str = "taxon_pages",
                   person_responses: str = "person_responses") -> Workspace:
    """The sheets of ``habitat`` and the supporting tables stored in ``data_dir``."""
    prepare_session(spark)
    sheets = LazyTables(aliases_for(habitat), lambda a: load_table(spark, data_dir, SHEETS[a].name))
    return Workspace(
        spark,
        sheets,
        lambda: load_catalogue(spark, data_dir, catalogue),
        lambda: load_table(spark, data_dir, taxon_pages),
        lambda: load_table(spark, data_dir, person_responses),
    )
