"""Extract daily time series from charts embedded in the scripts of saved statistics pages."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions import evaluate_once
from groovelake.functions.variants import as_date, as_integer, json_object_members
from groovelake.sources.documents import explode_with_position, parse_json_array

# JSON keys that hold a chart point's date and count, in order of precedence.
DATE_FIELDS = ("field", "category")
COUNT_FIELDS = ("value", "column-1")

_POINT_LIST_PATTERN = r'"dataProvider"\s*:\s*(?=(\[[^\]]*+\]))'


def extract_chart_by_id(page: Column, chart_id: str) -> Column:
    """Extract the first point array after the given chart ID, as a JSON string."""
    pattern = (
        rf'(?s)\A(?>.*?"id"\s*:\s*"{re.escape(chart_id)}").*?{_POINT_LIST_PATTERN}'
    )
    return _strip_trailing_comma(F.regexp_extract(page, pattern, 1))


def extract_longest_chart(page: Column) -> Column:
    """Extract the longest well-formed point array as a JSON string. Ties go to the first on the page."""

    def build_sort_key(text: Column, position: Column) -> Column:
        text = _strip_trailing_comma(text)
        point_count = F.coalesce(F.array_size(parse_json_array(text)), F.lit(-1))
        return F.struct(
            point_count.alias("points"),
            (-position).alias("earliness"),
            text.alias("text"),
        )

    return F.array_max(
        F.transform(
            F.regexp_extract_all(page, F.lit(_POINT_LIST_PATTERN), 1), build_sort_key
        )
    )["text"]


def explode_chart_points(pages: DataFrame, chart: Column) -> DataFrame:
    """Explode each page's `chart` into one row per point, with `point_no`, `stat_date` and `streams`.

    Unparseable dates and counts become null, and a page without points yields one row of nulls. If a point has
    none of the `COUNT_FIELDS`, the count falls back to its second field.
    """
    # Parsing does not preserve key order, so keep each point's raw JSON alongside the parsed value.
    parsed_and_raw = F.arrays_zip(
        parse_json_array(F.col("_chart")).alias("parsed"),
        F.from_json("_chart", "array<string>").alias("written"),
    )
    charts = pages.withColumn("_chart", evaluate_once(chart)).drop("content")
    points = explode_with_position(
        charts, parsed_and_raw, "point_no", "_point", outer=True
    )
    fields = F.col("_members")
    raw_date = F.coalesce(*[fields[name] for name in DATE_FIELDS])
    second_key = F.get(F.json_object_keys("_point.written"), 1)
    raw_count = F.coalesce(*[fields[name] for name in COUNT_FIELDS], fields[second_key])
    return (
        points.withColumn("_members", json_object_members("_point.parsed"))
        .withColumns({"stat_date": as_date(raw_date), "streams": as_integer(raw_count)})
        .drop("_chart", "_point", "_members")
    )


def _strip_trailing_comma(points_json: Column) -> Column:
    return F.regexp_replace(points_json, r",\s*\]\z", "]")
