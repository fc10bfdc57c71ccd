"""Storage layouts that minimize the data touched by a lookup, a micro-batch or an update."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from hearthmap.operators.curves import hilbert_position
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.tables import WriteLabel, Layout, Table, union_all

# Market partitions of the places table: minimum count, target size, and row group sizing.
MIN_PARTITIONS = 16
ROWS_PER_PARTITION = 4_000_000
ROW_GROUPS_PER_PARTITION = 32
MIN_ROW_GROUP_SIZE = 64

# Partitions of streaming state: the target size applies until a write reaches the maximum partition count.
ROWS_PER_KEY_PARTITION = 16_384
MAX_KEY_PARTITIONS = 2**16

# Listing files: minimum count, and the lower and upper bounds on rows per file.
MIN_FILES = 16
SMALLEST_FILE, LARGEST_FILE = 256, 1_000_000


class LookupLayout(Layout):
    """A layout for places that enables data skipping on lookups by market, category or zip.

    Markets are hashed into partitions, whose count scales with table size, so a market lookup reads one partition.
    One partition per market would create far too many, and would not distinguish null from ''. Within a partition,
    rows are clustered along a Hilbert curve over category and zip, so each row group covers a narrow range of both
    and Parquet statistics prune most of them. The id is the last sort key, so a skewed zip is split across tasks.
    """

    name = "lookups"

    def __init__(
        self, row_count: int | None = None, folder_rows: int = ROWS_PER_PARTITION
    ):
        super().__init__()
        self.row_count = row_count
        self.folder_rows = folder_rows

    def write(self, rows: DataFrame, output_dir: str) -> dict:
        row_count = rows.count() if self.row_count is None else self.row_count
        if not row_count:
            return {**super().write(rows, output_dir), "layout": self.name}
        num_partitions = max(MIN_PARTITIONS, row_count // self.folder_rows)
        hilbert_index = hilbert_position(rows, "category", "zip", row_count)
        keyed_df = rows.withColumns(
            {
                "market_folder": _hash_bucket(col("market"), num_partitions),
                "_curve": hilbert_index,
            }
        )
        sorted_df = _range_partition_and_sort(
            keyed_df, "market_folder", "_curve", "category", "zip", "id"
        ).drop("_curve")
        row_group_size = max(
            MIN_ROW_GROUP_SIZE, row_count // (num_partitions * ROW_GROUPS_PER_PARTITION)
        )
        sorted_df.write.option("parquet.block.row.count.limit", row_group_size).parquet(
            output_dir, partitionBy="market_folder"
        )
        return {"layout": self.name, "market_folders": num_partitions}


def write_lookup_layout(
    places: DataFrame,
    table: Table,
    row_count: int,
    label: WriteLabel | None = None,
    folder_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Overwrite the table with roughly ``row_count`` places using ``LookupLayout``, and return the stored rows."""
    return table.replace(places, label, LookupLayout(row_count, folder_rows))


def find_places(
    table: Table, filter_col: str, value: str, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of the stored places where ``filter_col`` equals ``value``."""
    matched_dfs = []
    for metadata, places in table.parts(
        f"{schemas.PLACES_SCHEMA}, market_folder int"
    ) or [({}, table.read(schemas.PLACES_SCHEMA))]:
        if filter_col == "market" and "market_folders" in metadata:
            places = places.filter(
                col("market_folder")
                == _hash_bucket(lit(value), metadata["market_folders"])
            )
        matched_dfs.append(places.filter(col(filter_col) == value).select(*columns))
    return union_all(matched_dfs)


class HashPartitionedLayout(Layout):
    """A layout hash-partitioned by one ``column``, such as zip, so that a join reads only the partitions it needs.

    Partitions hold about ``folder_rows`` rows, so large zips usually get their own partition, small ones share one,
    and a small write is left unpartitioned. Within a partition, rows are sorted by ``order``.
    """

    name = "key folders"

    def __init__(
        self,
        column: str,
        order: str,
        folder_rows: int = ROWS_PER_KEY_PARTITION,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(arrange)
        self.column = column
        self.order = order
        self.folder_rows = folder_rows

    def write(self, rows: DataFrame, output_dir: str) -> dict:
        rows = materialize(self.arrange(rows))
        num_partitions = min(
            2 ** (rows.count() // self.folder_rows).bit_length(), MAX_KEY_PARTITIONS
        )
        if num_partitions == 1:
            rows.sortWithinPartitions(self.order).write.parquet(output_dir)
            return {}
        keyed_df = rows.withColumn(
            "_folder", _hash_bucket(col(self.column), num_partitions)
        )
        # The row hash acts as a salt, so a skewed partition can be split across tasks.
        _range_partition_and_sort(
            keyed_df, "_folder", self.order, xxhash64(*rows.columns)
        ).write.parquet(output_dir, partitionBy="_folder")
        return {"layout": self.name, "folders": num_partitions}

    def read_for(self, lookup_keys: DataFrame, table: Table, schema: str) -> DataFrame:
        """Read the partitions for the values in ``lookup_keys``, regardless of how many values there are.

        Partitions are selected with a join, which Spark optimizes using dynamic partition pruning. This requires
        the other side to be a filtered scan and to be broadcast; it has at most ``MAX_KEY_PARTITIONS`` rows.
        """
        parts = table.parts(f"{schema}, _folder int")
        pruned_dfs = []
        if not any("folders" in metadata for metadata, _ in parts):
            return table.read(schema)
        values = materialize(lookup_keys.select(self.column).distinct())
        for metadata, rows in parts:
            if "folders" in metadata:
                partition_ids = values.select(
                    _hash_bucket(col(self.column), metadata["folders"]).alias("_folder")
                ).distinct()
                rows = rows.join(
                    broadcast(partition_ids.filter("_folder >= 0")),
                    "_folder",
                    "left_semi",
                )
            pruned_dfs.append(rows.drop("_folder"))
        return union_all(pruned_dfs)


class MarketSortedLayout(Layout):
    """A layout for listings, sorted by market and zip into size-bounded files so that each market spans few files."""

    name = "market files"

    def __init__(self, zip_areas: DataFrame, row_count: int):
        super().__init__()
        self.markets = zip_areas.selectExpr("zip", "market AS _market")
        self.file_rows = min(max(row_count // MIN_FILES, SMALLEST_FILE), LARGEST_FILE)

    def write(self, rows: DataFrame, output_dir: str) -> dict:
        sorted_df = _range_partition_and_sort(
            lookup(rows, self.markets, "zip", "left"), "_market", "zip", "listing_id"
        )
        sorted_df.drop("_market").write.option(
            "maxRecordsPerFile", self.file_rows
        ).parquet(output_dir)
        return {"layout": self.name}


def _range_partition_and_sort(rows: DataFrame, *order: Column | str) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _hash_bucket(value: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(value), lit(num_buckets)).cast("int")
