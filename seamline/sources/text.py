"""Read raw text files as one row per line. Large files are split across tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.cluster.lookups import fits_broadcast, lookup_join
from seamline.cluster.scratch import written
from seamline.cluster.session import get_conf_bytes
from seamline.cluster.workers import buffer_results

REJECT_COLUMNS = ("feed", "file_name", "line_text", "reason")

# Split on line feeds only, so a lone carriage return inside a value is preserved.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``line_text`` rows with file and input split metadata."""
    return _with_file_metadata(spark.read.options(**_READ_OPTIONS).text(path))


def read_lines_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving in a directory, with the same schema as ``read_lines``. Files must appear atomically."""
    reader = spark.readStream.options(**_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(input_dir))


def normalize_archived_lines(lines: DataFrame) -> DataFrame:
    """Normalize archived ``file_name``, ``line_no`` and ``line_text`` rows to match lines read from files.

    Strip each file's byte-order mark and each line's trailing carriage return. ``raw_text`` keeps the original.
    """
    line = F.col("line_text")
    without_bom = F.when(
        (F.col("line_no") == 1) & line.startswith(_BYTE_ORDER_MARK),
        F.substr(line, F.lit(2)),
    )
    return lines.withColumns(
        {
            "raw_text": line,
            "line_text": _strip_carriage_return(without_bom.otherwise(line)),
        }
    )


def group_lines_with_header(lines: DataFrame) -> DataFrame:
    """Group unmodified ``read_lines`` output into rows of ``file_name``, ``header`` (line 1) and data ``lines``.

    The task that reads a file's first split attaches the header itself, so those lines are read once and
    never shuffled. Only multi-split files are scanned up front, to build a header lookup table.
    """
    spark = lines.sparkSession
    is_first_split = F.col("split_start") == 0
    min_split_bytes = min(
        get_conf_bytes(spark, "spark.sql.files.openCostInBytes", "4MB"),
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes", "128MB"),
    )
    # The first predicate is evaluated during file listing, so smaller files are pruned without being opened.
    multi_split_df = lines.filter(
        (F.col("file_size") > min_split_bytes)
        & (F.col("split_size") < F.col("file_size"))
    )
    blocks = _group_lines_into_blocks(lines)
    if not multi_split_df.isEmpty():
        indexed_df = multi_split_df.filter(is_first_split).withColumn(
            "position", F.monotonically_increasing_id()
        )
        headers = written(
            indexed_df.groupBy("file_path").agg(
                F.min_by("line_text", "position").alias("registered")
            )
        )
        if fits_broadcast(headers):
            blocks = blocks.join(F.broadcast(headers), "file_path", "left")
        else:
            later_blocks = lookup_join(
                _group_lines_into_blocks(multi_split_df.filter(~is_first_split)),
                headers,
                ["file_path"],
            )
            blocks = _group_lines_into_blocks(lines.filter(is_first_split)).unionByName(
                later_blocks, allowMissingColumns=True
            )
        blocks = blocks.withColumn("header", F.coalesce("header", "registered"))
    return blocks.select(
        _decode_file_name(F.substring_index("file_path", "/", -1)), "header", "lines"
    )


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group consecutive lines from the same split into blocks. ``header`` is null except in a file's first split."""

    def group_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = header = None
        for batch in filter(len, batches):
            files, split_starts, texts = batch.columns
            is_boundary = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(split_starts[1:], split_starts[:-1]),
            )
            block_starts = np.concatenate([[0], 1 + np.flatnonzero(is_boundary)])
            headers, is_data = [], np.ones(len(batch), bool)
            for start in block_starts:
                previous_split = current_split
                current_split = (files[start].as_py(), split_starts[start].as_py())
                if current_split != previous_split:
                    is_data[start] = current_split[1] > 0
                    header = (
                        None
                        if is_data[start]
                        else texts[start].as_buffer().to_pybytes()
                    )
                headers.append(header)
            offsets = np.concatenate([[0], np.cumsum(is_data)])[[*block_starts, -1]]
            blocks = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), texts.filter(is_data)
            )
            yield pa.record_batch(
                {
                    "path": files.take(block_starts),
                    "header": pa.array(headers, pa.binary()),
                    "lines": blocks,
                }
            )

    # Pass lines to Arrow as binary, since a file may not be valid UTF-8.
    binary_df = lines.select(
        "file_path", "split_start", F.col("line_text").cast("binary")
    )
    blocks = binary_df.mapInArrow(
        lambda batches: buffer_results(group_by_split(batches)),
        "path string, header binary, lines array<binary>",
    )
    return blocks.selectExpr(
        "path AS file_path",
        "string(header) AS header",
        "CAST(lines AS array<string>) AS lines",
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        _decode_file_name(F.col("_metadata.file_name")),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_size"),
        _strip_carriage_return(F.col("value")).alias("line_text"),
    )


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a percent-encoded file name, keeping plus signs literal as in a URI."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


@dataclass(frozen=True)
class ParsedLines:
    """Parsed rows and rejected lines. Materialize or cache ``frame`` to read both without parsing twice."""

    frame: DataFrame

    @classmethod
    def sort(
        cls, lines: DataFrame, feed: str, reason: Column, columns: Sequence[str]
    ) -> "ParsedLines":
        """Classify lines as accepted (null ``reason``) or rejected, keeping the parsed values in ``columns``."""
        original_text = F.col(
            "raw_text" if "raw_text" in lines.columns else "line_text"
        )
        rejected_text = F.when(F.col("reason").isNotNull(), original_text).alias(
            "line_text"
        )
        classified_df = lines.withColumn("reason", reason)
        return cls(
            classified_df.select(
                *columns,
                F.lit(feed).alias("feed"),
                "file_name",
                rejected_text,
                "reason"
            )
        )

    @property
    def accepted(self) -> DataFrame:
        """One row per valid line: its typed values and ``file_name``."""
        return self.frame.filter(F.col("reason").isNull()).drop(
            "feed", "line_text", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        """One row per invalid line: ``feed``, ``file_name``, the original ``line_text`` and ``reason``."""
        return self.frame.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
