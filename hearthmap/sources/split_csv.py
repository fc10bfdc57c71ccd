"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. However, quotes come in
pairs, including escaped ones, so a line break is inside a field if and only if an odd number of quotes precede it.
Each task counts the quotes in its own lines, and a prefix sum over the file's splits gives each split's starting state.
Only the lines of multiline records then need to be reassembled.

Files must follow RFC 4180: a field that contains a quote must itself be quoted. The line ending (LF or CRLF) is
detected from the header. As in Spark's built-in reader, that line ending is normalized to LF within a field.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    expr,
    floor,
    format_string,
    from_csv,
    inline,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hearthmap.operators.joins import ESTIMATED_ROW_BYTES, with_join_hint
from hearthmap.scratch import materialize
from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer records are assumed to come from an unbalanced quote, which would otherwise consume the rest of the file.
MOST_RECORD_BYTES = 2**26


class MalformedCsvError(ValueError):
    """Raised when a file has an unexpected header or an unclosed quote."""


def parse_lines(
    lines_df: DataFrame, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Parse the lines returned by Spark's text reader into CSV records. Each file must have a header.

    The lines are materialized with their quote counts, so the result does not depend on repeatable file splits.
    """
    counted_df = materialize(count_quotes(lines_df))
    splits_df = materialize(_add_quote_prefix_sum(counted_df))
    _validate_files(splits_df, StructType.fromDDL(schema).names)
    splits_bytes = splits_df.agg(
        F.sum(octet_length("file") + ESTIMATED_ROW_BYTES)
    ).first()[0]
    data_df = counted_df.filter("NOT is_header").join(
        with_join_hint(splits_df.drop("header"), splits_bytes), ["file", "split"]
    )
    # Lines with an odd quote count alternately open and close a multiline record, so prior_flips // 2 is its index.
    prior_flips = expr("earlier + flips - flip")
    data_df = data_df.withColumn(
        "record",
        when((prior_flips % 2 == 1) | (col("flip") == 1), floor(prior_flips / 2)),
    )
    data_df = data_df.withColumn(
        "text",
        expr("if(crlf AND endswith(text, '\\r'), left(text, length(text) - 1), text)"),
    )
    records_df = (
        data_df.filter("record IS NULL")
        .select("text")
        .union(_assemble_records(data_df.filter("record IS NOT NULL")))
    )
    parsed_record = from_csv("text", schema, {**options, "header": "false"})
    return records_df.filter("text != ''").select(inline(array(parsed_record)))


def count_quotes(lines_df: DataFrame) -> DataFrame:
    """Return each line with its file, split, line ID, quote parity (``flip``) and running parity sum (``flips``)."""
    annotated_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flip""",
        "value NOT IN ('', '\\r') AS is_filled",
    )
    return annotated_df.mapInArrow(
        _count_quotes_in_partition,
        f"{annotated_df.schema.toNullable().toDDL()}, flips bigint, is_header boolean",
    )


def _count_quotes_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``flips`` and ``is_header`` per split. A task reads its lines in order, so no window shuffle is needed."""
    previous_split = None
    flip_counts = [0]
    non_empty_counts = [0]
    for batch in batches:
        while len(batch):
            split_key = batch["file"][0], batch["split"][0]
            line_count = pc.and_(
                pc.equal(batch["file"], split_key[0]),
                pc.equal(batch["split"], split_key[1]),
            ).true_count
            lines = batch[:line_count]
            batch = batch[line_count:]
            flip_counts = np.cumsum(lines["flip"], dtype=np.int64) + flip_counts[-1] * (
                split_key == previous_split
            )
            non_empty_counts = np.cumsum(lines["is_filled"]) + non_empty_counts[-1] * (
                split_key == previous_split
            )
            is_header = (
                np.asarray(lines["is_filled"])
                & (non_empty_counts == 1)
                & (split_key[1].as_py() == 0)
            )
            yield lines.append_column("flips", pa.array(flip_counts)).append_column(
                "is_header", pa.array(is_header)
            )
            previous_split = split_key


def _add_quote_prefix_sum(counted_df: DataFrame) -> DataFrame:
    """Compute the prefix sum of quote parity over each file's splits. The window holds only one row per split."""
    headers_df = counted_df.filter("is_header").selectExpr(
        "file", "split", "text AS header"
    )
    splits_df = (
        counted_df.groupBy("file", "split")
        .agg(F.sum("flip").alias("own"))
        .join(headers_df, ["file", "split"], "left")
    )
    file_window = Window.partitionBy("file").orderBy("split")
    is_crlf = F.max("header").over(file_window).endswith("\r")
    return splits_df.withColumns(
        {"earlier": F.sum("own").over(file_window) - col("own"), "crlf": is_crlf}
    )


def _validate_files(splits_df: DataFrame, columns: list[str]) -> None:
    files_df = splits_df.groupBy("file").agg(
        F.max("header").alias("header"), (F.sum("own") % 2).alias("unclosed")
    )
    for header, has_unclosed_quote, file in (
        files_df.groupBy("header", "unclosed").agg(F.min("file")).toLocalIterator()
    ):
        if has_unclosed_quote:
            raise MalformedCsvError(f"{file} has a quote that is never closed")
        if header and next(csv.reader([header.lower()])) != columns:
            raise MalformedCsvError(
                f"{file} should have the columns {', '.join(columns)}"
            )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    record_bytes = F.sum(octet_length("text") + 1).over(
        Window.partitionBy("file", "record")
    )
    size_error = raise_error(
        format_string(f"%s has a record of over {MOST_RECORD_BYTES} bytes", "file")
    )
    checked_df = lines_df.withColumn(
        "text",
        when(record_bytes <= MOST_RECORD_BYTES, col("text")).otherwise(size_error),
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))["text"]
    return (
        checked_df.groupBy("file", "record")
        .agg(array_join(sorted_lines, "\n").alias("text"))
        .select("text")
    )
