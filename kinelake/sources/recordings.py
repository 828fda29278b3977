"""Read headerless CSV recordings. Malformed lines are flagged instead of failing the job."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from kinelake.schemas import DOUBLE, LONG, build_schema

# The CSV schema of each file layout.
LAYOUTS = {
    "axes": build_schema(x=DOUBLE, y=DOUBLE, z=DOUBLE),
    "signal": build_schema(timestamp_ms=LONG, signal_value=DOUBLE),
    "times": build_schema(timestamp_ms=LONG),
}
VALUE_COLUMNS = ("timestamp_ms", "x", "y", "z", "signal_value")

# A cast alone would also accept NaN, Infinity, hexadecimal and suffixed forms such as "1f".
_NUMBER_PATTERNS = {
    LONG: r"\A[+-]?[0-9]+\z",
    DOUBLE: r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def read_recording_folder(spark: SparkSession, location: str, layout: str) -> DataFrame:
    """Read the CSV files of one layout as rows of ``recording_id``, ``layout`` and ``csv_text``.

    The id is a hash of the file name, so files with the same name in different layout
    directories belong to the same recording.
    """
    return spark.read.text(location, wholetext=True).select(
        xxhash64("_metadata.file_name").alias("recording_id"),
        lit(layout).alias("layout"),
        col("value").alias("csv_text"),
    )


def parse_recordings(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into a typed row. Invalid lines have null in all value columns."""
    lines_df = (
        files_df.select(
            "recording_id",
            "layout",
            posexplode(split("csv_text", r"\r?\n")).alias("index", "line"),
        )
        .filter(col("line") != "")
        .withColumn("fields", split("line", ","))
    )
    parsed_df = lines_df.withColumns(
        {name: _extract_value(name) for name in VALUE_COLUMNS}
    )
    return parsed_df.withColumn(
        "is_valid", reduce(or_, map(_matches_layout, LAYOUTS))
    ).select(
        "recording_id",
        "layout",
        (col("index") + 1).alias("line_no"),
        "is_valid",
        *(when(col("is_valid"), col(name)).alias(name) for name in VALUE_COLUMNS),
    )


def parse_valid_lines(files_df: DataFrame, *layouts: str) -> DataFrame:
    """Parse the files with the given layouts and return only the valid lines."""
    return parse_recordings(files_df.filter(col("layout").isin(*layouts))).filter(
        "is_valid"
    )


def _extract_value(column_name: str) -> Column:
    """Parse the numeric field that maps to ``column_name`` in the line's layout."""
    return coalesce(
        *(
            when(
                col("layout") == layout,
                _parse_number(
                    get("fields", schema.names.index(column_name)),
                    schema[column_name].dataType,
                ),
            )
            for layout, schema in LAYOUTS.items()
            if column_name in schema.names
        )
    )


def _parse_number(text: Column, dtype: DataType) -> Column:
    return when(text.rlike(_NUMBER_PATTERNS[dtype]), text.try_cast(dtype))


def _matches_layout(layout: str) -> Column:
    """Check that the line has this layout, the expected field count and only finite numbers."""
    columns = LAYOUTS[layout].names
    all_finite = reduce(
        and_, (F.abs(col(name).cast("double")) < float("inf") for name in columns)
    )
    has_expected_fields = (col("layout") == layout) & (size("fields") == len(columns))
    return coalesce(has_expected_fields & all_finite, lit(False))
