"""The six logsheets, their aliases and how to load them.

A workspace holds one sheet per habitat (water ``w``, sediment ``s``) and tab
(sampling ``s``, measured ``m``, observatory ``o``). The alias is the habitat
letter followed by the tab letter. Every sheet cell is text; columns whose
names start with ``_`` are landing metadata (``_row``, ``_site``,
``_loaded_at``) and are never checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

HABITATS = ("water", "sediment")
TABS = ("sampling", "measured", "observatory")


@dataclass(frozen=True)
class SheetInfo:
    alias: str
    habitat: str
    tab: str

    @property
    def name(self) -> str:
        return f"{self.habitat}_{self.tab}"

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


SHEETS: dict[str, SheetInfo] = {
    f"{h[0]}{t[0]}": SheetInfo(f"{h[0]}{t[0]}", h, t) for h in HABITATS for t in TABS
}


def alias(habitat: str, tab: str) -> str:
    return SHEETS[f"{habitat[0]}{tab[0]}"].alias


def habitats_for(selection: str) -> tuple[str, ...]:
    """Habitats covered by a selection of 'water', 'sediment' or 'all'."""
    if selection == "all":
        return HABITATS
    if selection in HABITATS:
        return (selection,)
    raise ValueError(f"habitat must be 'water', 'sediment' or 'all', not {selection!r}")


def aliases_for(selection: str, tabs: tuple[str, ...] = TABS) -> list[str]:
    return [alias(h, t) for h in habitats_for(selection) for t in tabs]


def sheet_columns(df: DataFrame) -> list[str]:
    """Columns typed by people, i.e. all but the ``_`` landing metadata."""
    return [c for c in df.columns if not c.startswith("_")]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_sheets(spark: SparkSession, data_dir: str, selection: str = "all") -> dict[str, DataFrame]:
    """Alias -> raw sheet DataFrame for every sheet of the selected habitats."""
    return {a: load_table(spark, data_dir, SHEETS[a].name) for a in aliases_for(selection)}
