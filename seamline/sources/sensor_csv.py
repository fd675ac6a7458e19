"""Parse sensor readings from CSV files, each with its own header and column order.

Spark's CSV reader applies one column order to all files and tolerates malformed quoting, so this module
parses each line using its own file's header. Large files are still split across tasks.

A line is rejected with the first applicable reason: ``bad_header``, ``bad_shape``, ``bad_timestamp``,
``no_equipment`` or ``bad_fuel``. Empty lines and the header (line 1) are neither accepted nor rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.cluster.scratch import checkpointed
from seamline.functions.parsing import (
    finite_or_null,
    matches,
    parse_flag,
    parse_number,
    parse_timestamp,
)
from seamline.schemas import SENSOR_COLUMNS
from seamline.sources.text import (
    ParsedLines,
    normalize_archived_lines,
    group_lines_with_header,
    read_lines,
)

FEED = "sensor_csv"

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_sensor_csv(spark: SparkSession, path: str) -> ParsedLines:
    """Read and parse the sensor CSV files at ``path``."""
    return parse_file_lines(read_lines(spark, path))


def parse_file_lines(lines: DataFrame) -> ParsedLines:
    """Parse lines directly from ``read_lines`` or from one micro-batch of ``read_lines_stream``."""
    blocks = _with_column_positions(group_lines_with_header(lines))
    return _parse(
        blocks.select("file_name", "layout", F.explode("lines").alias("line_text"))
    )


def parse_numbered_lines(lines: DataFrame) -> ParsedLines:
    """Parse archived CSV lines stored as ``file_name``, ``line_no`` and ``line_text``."""
    lines = normalize_archived_lines(lines)
    is_header = F.col("line_no") == 1
    headers = lines.filter(is_header).select(
        "file_name", F.col("line_text").alias("header")
    )
    return _parse(
        lookup_join(
            lines.filter(~is_header),
            checkpointed(_with_column_positions(headers)),
            ["file_name"],
        )
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = F.concat(line, F.lit(","))
    has_valid_quoting = matches(terminated_line, f"(?:(?:{_FIELD_PATTERN}),)++")
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, unquoted_fields
    )


def _with_column_positions(df: DataFrame) -> DataFrame:
    """Replace ``header`` with ``layout``: the sensor column indices followed by the header's field count.

    ``layout`` is null unless the header contains each sensor column exactly once.
    """
    names = F.col("names")
    is_valid = F.sort_array(
        F.filter(names, lambda name: name.isin(*SENSOR_COLUMNS))
    ) == F.lit(sorted(SENSOR_COLUMNS))
    positions = [
        (F.array_position(names, name) - 1).cast("int") for name in SENSOR_COLUMNS
    ]
    names_df = df.withColumn("names", split_fields(F.col("header")))
    return names_df.withColumn(
        "layout", F.when(is_valid, F.array(*positions, F.size(names)))
    ).drop("header", "names")


def _get_field(name: str) -> Column:
    return F.nullif(
        F.get("fields", F.col("layout")[SENSOR_COLUMNS.index(name)]), F.lit("")
    )


def _parse(lines: DataFrame) -> ParsedLines:
    # Pass the fields through a generator (explode) so downstream filters do not re-evaluate the split.
    typed_df = (
        lines.filter(F.col("line_text") != "")
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line_text")))))
        .withColumns(
            {
                "timestamp": parse_timestamp(_get_field("timestamp")),
                "equipment_id": _get_field("equipment_id"),
                "status": _get_field("status"),
                "fuel": parse_number(_get_field("fuel_consumption")),
                "maintenance_alert": parse_flag(_get_field("maintenance_alert")),
            }
        )
        .withColumn("fuel_consumption", finite_or_null("fuel"))
    )
    return ParsedLines.sort(typed_df, FEED, _reject_reason(), SENSOR_COLUMNS)


def _reject_reason() -> Column:
    return (
        F.when(F.col("layout").isNull(), "bad_header")
        .when(
            ~F.array_size("fields").eqNullSafe(F.element_at("layout", -1)), "bad_shape"
        )
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(F.col("equipment_id").isNull(), "no_equipment")
        .when(
            (_get_field("fuel_consumption") != "NaN") & F.col("fuel").isNull(),
            "bad_fuel",
        )
    )
