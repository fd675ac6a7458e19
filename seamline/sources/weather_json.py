"""Parse the weather service's JSON responses into daily rows.

A valid response is an object whose ``daily`` object holds the parallel arrays ``time``,
``temperature_2m_mean`` and ``precipitation_sum``. Malformed responses are skipped without raising an error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions.parsing import finite_or_null, iso_date

# Measures are parsed as variants so an element of the wrong type can be detected without invalidating the rest.
BODY_SCHEMA = "daily struct<time: array<string>, temperature_2m_mean: variant, precipitation_sum: variant>"

MIN_HTTP_ERROR_STATUS = 400

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def read_weather_json(payloads: DataFrame) -> DataFrame:
    """Return one row per payload and valid date in its ``body``, keeping the first occurrence of duplicate dates.

    Appends ``date``, ``temperature_mean`` and ``precipitation_sum`` to the payloads' other columns. A
    value is null if its array is missing or too short, or the element is not a JSON number.
    """
    passthrough_cols = [name for name in payloads.columns if name != "body"]
    position = F.col("position")
    return (
        _parse_daily_arrays(payloads)
        .select("*", F.posexplode("dates").alias("position", "date"))
        .filter(F.array_position("dates", F.col("date")) - 1 == position)
        .select(*passthrough_cols, "date", *_extract_measures_at(position))
    )


def extract_weather_for_date(payloads: DataFrame, date: Column) -> DataFrame:
    """Return one row per payload with the measures for ``date``, or nulls if its ``body`` has none."""
    passthrough_cols = [name for name in payloads.columns if name != "body"]
    position = (F.array_position("dates", date) - 1).cast("int")
    return _parse_daily_arrays(payloads).select(
        *passthrough_cols, date.alias("date"), *_extract_measures_at(position)
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the ``response_id``, ``location``, ``fetched_at`` and ``body`` of successful responses."""
    successful_df = responses.filter(F.col("http_status") < MIN_HTTP_ERROR_STATUS)
    return successful_df.select("response_id", "location", "fetched_at", "body")


def parse_daily_weather(responses: DataFrame) -> DataFrame:
    """Parse all successful responses into daily rows."""
    return read_weather_json(filter_successful_responses(responses))


def read_saved_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses, one per file, as ``file_name`` and ``body``."""
    return spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", F.col("value").alias("body")
    )


def _parse_daily_arrays(payloads: DataFrame) -> DataFrame:
    # from_json accepts trailing text and partially malformed JSON, so validate the body as an array element.
    is_valid_json = F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    daily = F.when(
        is_valid_json, F.from_json("body", BODY_SCHEMA, _STRICT_JSON_OPTIONS)["daily"]
    )

    def parse_measure_array(name: str) -> Column:
        """Return the elements as text, blanking JSON strings so quoted numbers are not parsed as numbers."""
        return F.from_json(
            F.regexp_replace(
                F.to_json(F.col("daily")[name]), _JSON_STRING_PATTERN, '""'
            ),
            "array<string>",
        )

    arrays = F.struct(
        F.transform("daily.time", iso_date).alias("dates"),
        parse_measure_array("temperature_2m_mean").alias("temperatures"),
        parse_measure_array("precipitation_sum").alias("rains"),
    )
    # The generators block predicate pushdown, which would make downstream filters parse the body again.
    parsed_df = payloads.withColumn("daily", F.explode(F.array(daily)))
    return parsed_df.select("*", F.inline(F.array(arrays))).drop("body", "daily")


def _extract_measures_at(position: Column) -> list[Column]:
    def extract_value(array_col: str) -> Column:
        return finite_or_null(F.get(array_col, position).try_cast("double"))

    return [
        extract_value("temperatures").alias("temperature_mean"),
        extract_value("rains").alias("precipitation_sum"),
    ]
