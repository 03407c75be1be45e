"""Star schema definition: the ten tables, their storage types, and their primary and foreign keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import VersionedTable
from groovelake.warehouse.advertising import FACT_KEY, monthly_table
from groovelake.warehouse.dimensions import dimension
from groovelake.warehouse.facts import ARTIST_DAY, LINK_KEY, TRANSACTION_KEY, fact_table


class WarehouseTable(NamedTuple):
    """A table's load `stage`, storage type, primary `key` columns and foreign key columns (`references`)."""

    stage: int
    stored_as: Callable[[Lake, str], VersionedTable]
    key: Sequence[str]
    references: Sequence[str] = ()


TABLES = {
    "artists": WarehouseTable(1, dimension, ["artist_id"]),
    "tracks": WarehouseTable(1, dimension, ["track_id"], ["artist_id"]),
    "campaigns": WarehouseTable(
        1, dimension, ["campaign_id"], ["artist_id", "platform_id"]
    ),
    "platforms": WarehouseTable(1, dimension, ["platform_id"]),
    "financial_transactions": WarehouseTable(
        2, fact_table, TRANSACTION_KEY, ["artist_id", "track_id", "platform_id"]
    ),
    "streaming_performance": WarehouseTable(
        3, fact_table, ARTIST_DAY, ["artist_id", "platform_id"]
    ),
    "social_media_performance": WarehouseTable(
        4, fact_table, ARTIST_DAY, ["artist_id", "platform_id"]
    ),
    "advertising_performance": WarehouseTable(
        5, monthly_table, [FACT_KEY], ["campaign_id"]
    ),
    "pixel_events": WarehouseTable(
        5, monthly_table, [FACT_KEY, "event_type"], [FACT_KEY]
    ),
    "link_analytics": WarehouseTable(
        6, fact_table, LINK_KEY, ["artist_id", "track_id"]
    ),
}
# Maps each foreign key column to the table it references.
REFERENCED_TABLES = {
    "artist_id": "artists",
    "track_id": "tracks",
    "campaign_id": "campaigns",
    "platform_id": "platforms",
    FACT_KEY: "advertising_performance",
}


def read_warehouse_table(lake: Lake, name: str) -> DataFrame | None:
    """Read one of `TABLES`, or return None if it has never been loaded."""
    return TABLES[name].stored_as(lake, name).read()


def read_warehouse(lake: Lake) -> dict[str, DataFrame]:
    """Return every loaded table in `TABLES`, keyed by name."""
    tables = {name: read_warehouse_table(lake, name) for name in TABLES}
    return {name: df for name, df in tables.items() if df is not None}
