"""Parse SQL dump files with one single-row INSERT per line. No statement is ever executed.

A line that inserts into the target table is accepted if it is well formed and its values have the
expected types, and rejected otherwise. All other lines are ignored.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions.parsing import NUMBER_PATTERN, finite_or_null, iso_date
from seamline.sources.text import ParsedLines, read_lines

MAX_MINE_ID = 4294967295

# Possessive quantifiers keep matching linear, even for very long string literals.
_STRING_PATTERN = r"'(?:[^']++|'')*+'"
_NULL_PATTERN = "(?i:NULL)"


@dataclass(frozen=True)
class Field:
    """A column's SQL literal pattern and the function that converts the literal to a typed value."""

    pattern: str
    convert: Callable[[Column], Column]
    required: bool = False


@dataclass(frozen=True)
class DumpTable:
    """Parsing spec for a dumped table: its name, ordered fields and reject reason for invalid lines."""

    name: str
    fields: Mapping[str, Field]
    reject_reason: str

    @property
    def target_pattern(self) -> str:
        return rf"\A *+(?i:INSERT) ++(?i:INTO) ++(?:[^ .(]++\.)?{self.name}(?=[ (])"

    @property
    def statement_pattern(self) -> str:
        """Regex that matches a well-formed INSERT and captures its VALUES list."""
        comma = " *+, *+"
        columns_pattern = comma.join(self.fields)
        values_pattern = comma.join(
            f"(?:{field.pattern}|{_NULL_PATTERN})" for field in self.fields.values()
        )
        return (
            rf"{self.target_pattern} *+(?:\( *+{columns_pattern} *+\) *+)?"
            rf"(?i:VALUES) *+\( *+({values_pattern}) *+\) *+;? *+\z"
        )


def _parse_string(value: Column) -> Column:
    unquoted = F.substring(value, 2, F.length(value) - 2)
    return F.when(value.startswith("'"), F.replace(unquoted, F.lit("''"), F.lit("'")))


def _parse_date(value: Column) -> Column:
    return iso_date(_parse_string(value))


def _parse_measure(value: Column) -> Column:
    return finite_or_null(value.try_cast("double"))


def _parse_mine_id(value: Column) -> Column:
    mine_id = value.try_cast("bigint")
    return F.when(mine_id <= MAX_MINE_ID, mine_id)


_MINE_ID_FIELD = Field("[0-9]++", _parse_mine_id, required=True)

LOGS = DumpTable(
    "production_logs",
    {
        "date": Field(_STRING_PATTERN, _parse_date, required=True),
        "mine_id": _MINE_ID_FIELD,
        "shift": Field(_STRING_PATTERN, _parse_string, required=True),
        "tons_extracted": Field(NUMBER_PATTERN, _parse_measure),
        "quality_grade": Field(NUMBER_PATTERN, _parse_measure),
    },
    "bad_log",
)

MINES = DumpTable(
    "mines",
    {
        "mine_id": _MINE_ID_FIELD,
        "mine_code": Field(_STRING_PATTERN, _parse_string),
        "mine_name": Field(_STRING_PATTERN, _parse_string),
        "location": Field(_STRING_PATTERN, _parse_string),
        "operational_status": Field(_STRING_PATTERN, _parse_string),
    },
    "bad_mine",
)


def parse_dump_lines(lines: DataFrame, table: DumpTable) -> ParsedLines:
    """Parse the INSERT lines for ``table`` into typed rows and rejected lines, without a shuffle."""
    line = F.col("line_text")
    values_text = F.regexp_extract(line, table.statement_pattern, 1)
    values = F.regexp_extract_all(values_text, F.lit(f"{_STRING_PATTERN}|[^ ,]++"), 0)
    inserts_df = lines.filter(
        line.contains(table.name) & line.rlike(table.target_pattern)
    )
    # Pass the values through a generator (explode) so downstream filters do not re-evaluate the regex.
    tokenized_df = inserts_df.withColumn("values", F.explode(F.array(values)))
    typed_df = tokenized_df.withColumns(
        {
            name: field.convert(F.get("values", i))
            for i, (name, field) in enumerate(table.fields.items())
        }
    )
    is_invalid = F.size("values") == 0
    for name, field in table.fields.items():
        if field.required:
            is_invalid |= F.col(name).isNull()
    return ParsedLines.sort(
        typed_df, "dump", F.when(is_invalid, table.reject_reason), list(table.fields)
    )


def read_insert_dump(spark: SparkSession, path: str, table: DumpTable) -> ParsedLines:
    """Read and parse one table from the dump files at ``path``."""
    return parse_dump_lines(read_lines(spark, path), table)
