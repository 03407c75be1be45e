"""Data contracts defining the schema and constraints of each curated dataset."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

from groovelake.errors import SchemaError
from groovelake.operators.conform import require_columns

# Spark types accepted for each logical type. Dates may be strings, as long as they parse.
ACCEPTED_TYPES = {
    "date": (DateType, StringType),
    "text": (StringType,),
    "integer": (IntegralType,),
    "number": (NumericType,),
    "boolean": (BooleanType,),
}
NON_NEGATIVE_RANGE = (0, None)
# Column name keywords that indicate a non-negative quantity.
QUANTITY_KEYWORDS = ("count", "views", "streams", "revenue")


@dataclass(frozen=True)
class DatasetContract:
    """A dataset's required columns, their logical types, and their value constraints.

    Nulls are allowed only in the `nullable` columns. `ranges` holds inclusive bounds, where None means unbounded.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    max_staleness_days: int = 7
    max_gap_days: int = 30

    @classmethod
    def inferred(cls, name: str, df: DataFrame) -> "DatasetContract":
        """Infer a contract from column names and types: dates must parse and quantities must be non-negative."""
        columns = {}
        for schema_field in df.schema:
            lower_name = schema_field.name.lower()
            if "date" in lower_name and isinstance(
                schema_field.dataType, ACCEPTED_TYPES["date"]
            ):
                columns[schema_field.name] = "date"
            elif any(kw in lower_name for kw in QUANTITY_KEYWORDS) and isinstance(
                schema_field.dataType, NumericType
            ):
                columns[schema_field.name] = "number"
        ranges = {
            column: NON_NEGATIVE_RANGE
            for column, logical_type in columns.items()
            if logical_type == "number"
        }
        return cls(name, columns, nullable=tuple(columns), ranges=ranges)

    def of_kind(self, logical_type: str) -> list[str]:
        """Return the columns with the given logical type, in declaration order."""
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == logical_type
        ]

    def renamed(self, **column_mapping: str) -> "DatasetContract":
        """Return a copy of the contract with columns renamed according to `column_mapping`."""

        def rename(name: str) -> str:
            return column_mapping.get(name, name)

        return replace(
            self,
            columns={
                rename(name): logical_type
                for name, logical_type in self.columns.items()
            },
            primary_key=tuple(map(rename, self.primary_key)),
            nullable=tuple(map(rename, self.nullable)),
            ranges={rename(name): bounds for name, bounds in self.ranges.items()},
        )

    def mistyped_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` whose Spark type is incompatible with their declared logical type."""
        return [
            schema_field.name
            for schema_field in df.schema
            if schema_field.name in self.columns
            and not isinstance(
                schema_field.dataType, ACCEPTED_TYPES[self.columns[schema_field.name]]
            )
        ]

    def require_schema(self, df: DataFrame) -> None:
        """Raise `SchemaError` unless `df` has every required column with a compatible type."""
        require_columns(df, self.columns)
        if mistyped := self.mistyped_columns(df):
            raise SchemaError(
                f"{self.name} has columns of the wrong type: {', '.join(mistyped)}"
            )


_VIDEO_COUNT_COLUMNS = ("video_views", "profile_views", "likes", "comments", "shares")
_AD_METRIC_COLUMNS = ("spend_usd", "reach", "clicks", "impressions")
_STORE_COUNT_COLUMNS = ("main_streams", "second_streams")

VIDEO = DatasetContract(
    "video",
    {
        "date": "date",
        "artist": "text",
        **dict.fromkeys(_VIDEO_COUNT_COLUMNS, "integer"),
    },
    primary_key=("date", "artist"),
    ranges=dict.fromkeys(_VIDEO_COUNT_COLUMNS, NON_NEGATIVE_RANGE),
)
AUDIENCE = DatasetContract(
    "audience",
    {
        "date": "date",
        "artist_name": "text",
        "listeners": "integer",
        "followers": "integer",
    },
    primary_key=("date", "artist_name"),
    ranges={"listeners": NON_NEGATIVE_RANGE, "followers": NON_NEGATIVE_RANGE},
)
STREAMING = DatasetContract(
    "streaming",
    {
        "date": "date",
        "platform": "text",
        "artist": "text",
        "streams": "integer",
        "revenue": "number",
    },
    nullable=("artist", "revenue"),
    ranges={"streams": NON_NEGATIVE_RANGE, "revenue": NON_NEGATIVE_RANGE},
)
TRANSACTIONS = DatasetContract(
    "transactions",
    {"date": "date", "description": "text", "amount": "number", "category": "text"},
    nullable=("category",),
)
STATEMENTS = DatasetContract(
    "statements",
    {
        "account_id": "integer",
        "row_no": "integer",
        "reporting_date": "date",
        "earnings_usd": "number",
    },
    primary_key=("account_id", "row_no"),
    max_staleness_days=62,
    max_gap_days=62,
)
AD_EXPORTS = DatasetContract(
    "ad_exports",
    {
        "account_id": "integer",
        "campaign_id": "text",
        "stat_date": "date",
        **dict.fromkeys(_AD_METRIC_COLUMNS, "number"),
    },
    ranges=dict.fromkeys(_AD_METRIC_COLUMNS, NON_NEGATIVE_RANGE),
)
DAILY_STREAMS = DatasetContract(
    "daily_streams",
    {
        "account_id": "integer",
        "source": "text",
        "stat_date": "date",
        **dict.fromkeys(_STORE_COUNT_COLUMNS, "integer"),
    },
    primary_key=("account_id", "source", "stat_date"),
    ranges=dict.fromkeys(_STORE_COUNT_COLUMNS, NON_NEGATIVE_RANGE),
)
