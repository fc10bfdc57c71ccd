"""Read and write listing feed files, as CSV with a header or as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthmap.sources import schemas
from hearthmap.sources.split_csv import parse_lines

# CSV follows RFC 4180: quotes are escaped by doubling, quoted fields may span lines, and whitespace is significant.
# An unquoted empty field is null, whereas "" is an empty string.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark's CSV reader treats "" as null unless ``nullValue`` is set to something else. This never occurs in text files.
NULL_SENTINEL = "\0null\0"

# Maximum size of a CSV file that is read by a single task.
TASK_BYTES = 2**27


def read_listing_seed(
    spark: SparkSession,
    path: str,
    file_format: str,
    task_bytes: int = TASK_BYTES,
    **discovery_options: str,
) -> DataFrame:
    """Read feed files with the listing feed schema. A mismatched header or a malformed record fails the read.

    Spark cannot split multiline CSV, so files larger than ``task_bytes`` are parsed with ``split_csv``.
    ``discovery_options`` are Spark's file discovery options, such as ``pathGlobFilter``.
    """
    options = {
        **_get_format_options(file_format),
        "mode": "FAILFAST",
        "nullValue": NULL_SENTINEL,
    }
    df = spark.read.load(
        path, file_format, schemas.LISTING_FEED_SCHEMA, **options, **discovery_options
    )
    if file_format != "csv":
        return df
    is_large = col("_metadata.file_size") > task_bytes
    lines = spark.read.text(path, lineSep="\n", **discovery_options).filter(is_large)
    return (
        df
        if lines.isEmpty()
        else df.filter(~is_large).union(
            parse_lines(lines, schemas.LISTING_FEED_SCHEMA, options)
        )
    )


def read_drop_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read all feed files in a directory, choosing each file's format by its extension."""
    csv_df, json_df = (
        read_listing_seed(
            spark,
            landing_dir,
            file_format,
            pathGlobFilter=f"*.{file_format}*",
            recursiveFileLookup="true",
        )
        for file_format in FORMAT_OPTIONS
    )
    return csv_df.union(json_df)


def write_listing_seed(listings: DataFrame, path: str, file_format: str) -> None:
    """Write feed rows to a new directory, as files that round-trip through ``read_listing_seed``."""
    listings.write.save(
        path,
        file_format,
        timestampFormat=TIMESTAMP_FORMAT,
        **_get_format_options(file_format),
    )


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"drop files are {' or '.join(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]
