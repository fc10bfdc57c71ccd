"""Versioned output tables with atomic commits, so an interrupted job never leaves a partial write visible.

Each write goes to a new folder under the table root and is committed once the state file, a small
manifest of the active folders, references it. Commits alternate between two state files, so a torn write
corrupts only the older one. This needs no rename or directory listing, so it also works on object stores.
Each table assumes a single writer at a time: a commit fails if another writer has committed first, but
two exactly simultaneous commits are not detected.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from hearthmap.scratch import new_scratch_path, hadoop_path
from hearthmap.sources.schemas import ID_COLUMNS

logger = logging.getLogger(__name__)

# Include null fields in JSON output; other formats ignore this option.
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Number of appended folders in one tier that triggers compaction into a single folder of the next tier.
MERGED_AT_ONCE = 8

Validator = Callable[[DataFrame], None]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to a table since it was opened."""


class WriteLabel(NamedTuple):
    """Idempotency key used to detect a repeated write. A table records the last step of each writer."""

    writer: str
    step: str = ""


class Layout:
    """Strategy for writing rows to files. The base layout applies ``arrange`` and writes plain Parquet."""

    name: str | None = None

    def __init__(self, arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.arrange = arrange

    def write(self, rows: DataFrame, folder: str) -> dict:
        """Write a new folder and return metadata for readers. A folder with a ``layout`` key is scanned separately."""
        self.arrange(rows).write.parquet(folder)
        return {}


DEFAULT_LAYOUT = Layout()


def source_file_path() -> Column:
    """Return the file path of a ``Table.parts`` row, starting at its version folder. Filtering on it prunes files."""
    return regexp_replace("_metadata.file_path", r"^.*/(?=\d{10}\.\w{12}/)", "")


class Table:
    """A snapshot of the table at ``root`` as of when it was opened, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._state = self._stored_state()
        self._written: set[str] = set()
        self._merged: set[str] = set()
        self._listed: dict[tuple[str, str], DataFrame] = {}
        self._id_column = ID_COLUMNS.get(root.rpartition("/")[2])
        self.initial: DataFrame | None = None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version > 0

    def last_step(self, writer: str) -> str | None:
        """Return the step of the writer's last label, or None if it has not written."""
        return self._state["steps"].get(writer)

    def has_label(self, label: WriteLabel, latest: bool = False) -> bool:
        """Return whether this is the writer's last label. With ``latest``, also require that no commit followed it."""
        return self.last_step(label.writer) == label.step and (
            not latest or self.note("writer") == label.writer
        )

    def note(self, name: str):
        """Return the named metadata value from the latest commit, or None if it is absent."""
        return self._state["folders"][-1].get(name) if self.exists() else None

    def folders(self) -> list[str]:
        """Return the paths of the active folders. Any other folder is eligible for cleanup."""
        return list(map(self._folder, self._state["folders"]))

    def replaced_files(self) -> dict[str, list[str]]:
        """Map each active folder name, oldest first, to its logically deleted files."""
        return {
            part["name"]: part.get("replaced", []) for part in self._state["folders"]
        }

    def highest_id(self) -> int:
        """Return the ID high-water mark of the table, or of ``initial`` before the first commit. Defaults to 0."""
        if "highest_id" not in self._state:
            self._state["highest_id"] = 0
            if self.exists() or self.initial is not None:
                self.reserve_ids(
                    self.read(f"{self._id_column} bigint")
                    if self.exists()
                    else self.initial
                )
        return self._state["highest_id"]

    def reserve_ids(self, rows: DataFrame) -> None:
        """Advance the ID high-water mark to cover ``rows``. The next commit persists it."""
        self._reserve_up_to(rows.agg(F.max(self._id_column)).first()[0])

    def read(
        self, schema: StructType | str | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the rows committed after ``after_version`` (all by default), projected to ``schema`` if given."""
        scans = [df for _, df in self.parts(schema, after_version)]
        if not scans and schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return (
            union_all(scans)
            if scans
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def parts(
        self, schema: StructType | str | None, after_version: int = 0
    ) -> list[tuple[dict, DataFrame]]:
        """Return the same rows as ``read``, as (write metadata, DataFrame) pairs grouped by storage layout."""
        return self._scans(
            schema,
            [
                part
                for part in self._state["folders"]
                if part["version"] > after_version
            ],
        )

    def read_folder(self, name: str, schema: str) -> DataFrame:
        """Read the active folder with the given name."""
        return self._scan(
            schema, [part for part in self._state["folders"] if part["name"] == name]
        )

    def replace(
        self,
        rows: DataFrame,
        label: WriteLabel | None = None,
        layout: Layout = DEFAULT_LAYOUT,
        check: Validator | None = None,
        files: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table, or only the given ``files``, with ``rows`` and return the rows as stored.

        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        return self._commit(
            rows,
            [] if files is None else self._without(files),
            label,
            {},
            layout,
            check,
        )

    def append(
        self,
        rows: DataFrame,
        label: WriteLabel | None = None,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> DataFrame:
        """Append ``rows`` without deduplicating and return them as stored.

        A label makes the write idempotent: a retry with the same label is a no-op.
        """
        if label and self.has_label(label):
            logger.info("%s already holds the write labeled %s", self.root, label)
            return rows.limit(0)
        return self._commit(rows, self._state["folders"], label, {"tier": 0}, layout)

    def take_over(self, old: Table, defaults: Mapping[str, str | None]) -> None:
        """Initialize as a shallow clone of ``old``, or of its ``.parquet`` source if it has no commits.

        No files are moved or copied. String columns in ``defaults`` that the files lack are read as their default.
        """
        source_part = {
            "name": f"{old.root.rpartition('/')[2]}.parquet",
            "source": f"{old.root}.parquet",
        }
        parts = [
            {**part, "source": old._folder(part), "version": 1}
            for part in old._state["folders"] or [source_part]
        ]
        for part in parts:
            existing_columns = {
                column.lower() for column in self._scan(None, [part]).columns
            }
            missing_defaults = {
                name: default
                for name, default in defaults.items()
                if name not in existing_columns
            }
            part |= {
                "defaults": part.get("defaults", {}) | missing_defaults,
                "tier": None,
            }
        self._publish({**old._state, "version": 1, "folders": parts, "steps": {}})

    def compact(
        self, layout: Layout = DEFAULT_LAYOUT, schema: str | None = None
    ) -> None:
        """Compact recently appended folders by tier, keeping the folder count logarithmic in the number of appends.

        Superseded folders written by this instance are deleted at its next compaction, giving readers time to finish.
        """
        compacted_folders = set()
        while (tier := self.note("tier")) is not None:
            tier_parts = [
                part for part in self._state["folders"] if part.get("tier") == tier
            ]
            if len(tier_parts) < MERGED_AT_ONCE:
                break
            retained_parts = [
                part for part in self._state["folders"] if part not in tier_parts
            ]
            merged_df = union_all([df for _, df in self._scans(schema, tier_parts)])
            self._commit(
                merged_df,
                retained_parts,
                None,
                {"tier": tier + 1, "version": tier_parts[-1]["version"]},
                layout,
            )
            compacted_folders.update(map(self._folder, tier_parts))
        if compacted_folders:
            for folder in self._merged & self._written:
                file_system, path = hadoop_path(self.spark, folder)
                file_system.delete(path, True)
            self._written, self._merged = (
                self._written - self._merged,
                compacted_folders,
            )

    def _reserve_up_to(self, max_id: int | None) -> None:
        self._state["highest_id"] = max(self.highest_id(), max_id or 0)

    def _without(self, files: Collection[str]) -> list[dict]:
        """Return the folder entries with ``files`` marked as replaced, dropping any folder left empty."""
        updated_parts, unmatched_files = [], set(files)
        for part in self._state["folders"]:
            part_files = sorted(
                file
                for file in unmatched_files
                if f"/{part['name']}/" in f"/{unquote(file)}/"
            )
            unmatched_files.difference_update(part_files)
            updated_parts.append(
                {**part, "replaced": [*part.get("replaced", ()), *part_files]}
            )
        if unmatched_files:
            raise ValueError(f"{min(unmatched_files)} is no file of {self.root}")
        return [
            part
            for part in updated_parts
            if not self._scan("unread int", [part]).isEmpty()
        ]

    def _commit(
        self,
        rows: DataFrame,
        kept: list[dict],
        label: WriteLabel | None,
        metadata: dict,
        layout: Layout,
        check: Validator | None = None,
    ) -> DataFrame:
        version = self.version + 1
        part = {
            "name": f"{version:010d}.{uuid.uuid4().hex[:12]}",
            "version": version,
            "writer": label and label.writer,
        }
        # The default layout evaluates the rows exactly once, so the max ID can be observed during the write.
        id_observation = (
            Observation()
            if layout is DEFAULT_LAYOUT and self._id_column in rows.columns
            else None
        )
        if id_observation:
            rows = rows.observe(id_observation, F.max(self._id_column).alias("highest"))
        part |= metadata | layout.write(rows, self._folder(part))
        self._written.add(self._folder(part))
        written_df = self._scan(rows.schema, [part])
        if check:
            check(written_df)
        if id_observation:
            self._reserve_up_to(id_observation.get["highest"])
        elif self._id_column in written_df.columns:
            self.reserve_ids(written_df)
        steps = self._state["steps"] | dict([label] if label else [])
        self._publish(
            {
                **self._state,
                "version": version,
                "folders": [*kept, part],
                "steps": steps,
            }
        )
        return written_df

    def _publish(self, state: dict) -> None:
        if self._stored_state()["version"] != state["version"] - 1:
            raise ConcurrentWriteError(
                f"{self.root} has changed since version {state['version'] - 1}"
            )
        file_system, path = self._state_file(state["version"] % 2)
        file = file_system.create(path, True)
        file.write(json.dumps(state).encode())
        file.close()
        self._state = state
        self._listed = {
            key: df for key, df in self._listed.items() if key[0] in self.folders()
        }
        logger.info("committed %s", self.folders()[-1])

    def _stored_state(self) -> dict:
        states = [{"version": 0, "folders": [], "steps": {}}]
        for file_system, path in map(self._state_file, range(2)):
            if file_system.exists(path):
                file = file_system.open(path)
                try:
                    states.append(json.loads(file.readAllBytes()))
                except json.JSONDecodeError:
                    logger.warning("passing over the unfinished commit %s", path)
                finally:
                    file.close()
        return max(states, key=lambda state: state["version"])

    def _state_file(self, turn: int):
        """Return the file system and path of a state file.

        On local disk, bypass Hadoop's checksum file, which cannot be updated atomically with the state file.
        """
        file_system, path = hadoop_path(self.spark, f"{self.root}/_state.{turn}.json")
        is_local = file_system.getUri().getScheme() == "file"
        return file_system.getRawFileSystem() if is_local else file_system, path

    def _folder(self, part: dict) -> str:
        return part.get("source") or f"{self.root}/{part['name']}"

    def _scans(
        self, schema: StructType | str | None, parts: list[dict]
    ) -> list[tuple[dict, DataFrame]]:
        plain_parts = [
            part
            for part in parts[1:]
            if not any(map(part.get, ("layout", "replaced", "source")))
        ]
        scan_groups = filter(
            None, [*([part] for part in parts if part not in plain_parts), plain_parts]
        )
        return [(group[0], self._scan(schema, group)) for group in scan_groups]

    def _scan(self, schema: StructType | str | None, parts: list[dict]) -> DataFrame:
        part = parts[0]
        folders = list(map(self._folder, parts))
        df = self._listed.get((folders[0], str(schema)))
        if df is None and schema is None:
            df = self.spark.read.parquet(
                *folders, mergeSchema=True, recursiveFileLookup="layout" in part
            )
        elif df is None:
            read_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            df = (
                self.spark.read.schema(read_schema)
                .parquet(*folders)
                .selectExpr(*read_schema.names)
            )
        if "layout" in part:
            # Reuse the file listing: there may be thousands of subfolders, which a stream should list only once.
            self._listed[folders[0], str(schema)] = df
        for name, default in part.get("defaults", {}).items():
            if schema is None or name in df.columns:
                df = df.withColumn(name, lit(default).cast("string"))
        return (
            df.filter(~source_file_path().isin(part["replaced"]))
            if part.get("replaced")
            else df
        )


class Outputs:
    """The folder that holds a job's output tables. Defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self._opened: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the named table, which may not exist yet. It is opened once, so a job sees a consistent snapshot."""
        if name not in self._opened:
            self._opened[name] = Table(self.spark, f"{self.folder}/{name}")
        return self._opened[name]

    def current(self, name: str, initial: DataFrame) -> DataFrame:
        """Return the rows a job should update: those committed by a previous run, or ``initial`` if there is none."""
        table = self.table(name)
        table.initial = initial
        return table.read(initial.schema) if table.exists() else initial

    def seeded(self, name: str, initial: DataFrame) -> Table:
        """Open a table for appending, seeding it with ``initial`` on first use."""
        table = self.table(name)
        if not table.exists():
            table.replace(initial)
        return table

    def stage(
        self,
        name: str,
        label: WriteLabel,
        compute: Callable[[], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Return a pipeline stage's output, computing and storing it unless the latest commit has this label."""
        table = self.table(name)
        if not table.has_label(label, latest=True):
            table.replace(compute(), label)
        return table.read(schema)


def union_all(dfs: Collection[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def fingerprint(*inputs: DataFrame) -> str:
    """Return an order-independent content hash of the input rows, for use as a step identifier."""
    hash_dfs = (
        df.select(xxhash64(to_json(struct("*"))).cast("decimal(38)").alias("hash"))
        for df in inputs
    )
    return str(reduce(DataFrame.union, hash_dfs).agg(F.sum("hash")).first()[0])
