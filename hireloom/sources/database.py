"""Read a folder of Parquet tables as a mapping from table name to DataFrame."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from hireloom.model.tables import SCHEMAS, declared_schema
from hireloom.operators.frames import union_all
from hireloom.operators.joins import without
from hireloom.session import enable_skew_join_optimization
from hireloom.sources import files
from hireloom.sources.partitions import PARTITION_COLUMNS, Layer

MANIFEST = "_manifest.json"
BATCHES_FOLDER = "batches"
_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table within ``folder``."""
    return f"{folder}/{name}{_SUFFIX}"


def is_published(spark: SparkSession, target: str) -> bool:
    """Return whether a job has published its tables to ``target``."""
    return files.exists(spark, f"{target}/{MANIFEST}")


def find_latest_batch(spark: SparkSession, target: str) -> str | None:
    """Return the folder of the latest committed streaming batch in ``target``, if any."""
    batch_names = reversed(files.children(spark, f"{target}/{BATCHES_FOLDER}"))
    batch_folders = (f"{target}/{BATCHES_FOLDER}/{name}" for name in batch_names)
    return next(
        (folder for folder in batch_folders if is_published(spark, folder)), None
    )


@dataclass(frozen=True)
class LayeredTable:
    """A table that a stream writes incrementally, with its layers in ``parts``, oldest first.

    If ``on_source`` is set, the source table is the base layer. If ``key`` is set, a row replaces
    rows with the same key in older layers.
    """

    parts: Sequence[Layer] = ()
    key: str | None = None
    on_source: bool = False


def merge_layers(layers: Sequence[DataFrame], key: str | None) -> DataFrame:
    """Union the layers, given oldest first, dropping rows whose ``key`` occurs in a newer layer."""
    if key is None:
        return union_all(layers)
    filtered_layers = [
        without(
            layer,
            key,
            union_all(newer_layer.select(key) for newer_layer in layers[next_index:]),
            by=key,
        )
        for next_index, layer in enumerate(layers[:-1], start=1)
    ]
    return union_all([*filtered_layers, layers[-1]])


class Database(Mapping[str, DataFrame]):
    """The tables in a folder, read with their stored schemas.

    The folder either holds ``<table>.parquet`` entries or is the target of an earlier job. A job
    writes only the tables it changes, so the others are read from that job's own source. A stream's
    target is read as a snapshot of the latest ``batch`` that was committed when it was opened.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.folder = files.qualify_path(
            spark, find_latest_batch(spark, str(folder)) or str(folder)
        )
        self._frames: dict[str, DataFrame] = {}
        self._listed: dict[str, DataFrame] = {}
        self._manifest = {"schemas": {}, "layers": {}}
        if is_published(spark, self.folder):
            self._manifest = json.loads(
                files.read_text(spark, f"{self.folder}/{MANIFEST}")
            )
        self.batch: int | None = self._manifest.get("batch")
        self.written: list[str] = list(self._manifest["schemas"])

    @cached_property
    def source(self) -> Database | None:
        """The fallback database for tables not `written` here, or None for a plain folder."""
        folder = self._manifest.get("source")
        return None if folder is None else type(self)(self.spark, folder)

    @cached_property
    def origin(self) -> Database:
        """The publishing job's input: its source, or a streaming batch on top of that source."""
        return type(self)(self.spark, self._manifest["origin"])

    @cached_property
    def state(self) -> str:
        """A fingerprint that changes when table files are added, removed or replaced."""
        if self.source is None:
            fingerprints = [
                (name, files.get_path_fingerprint(self.spark, self.path(name)))
                for name in self
            ]
        else:
            fingerprints = [
                self.source.state,
                files.get_path_fingerprint(self.spark, f"{self.folder}/{MANIFEST}"),
            ]
        return sha256(json.dumps(fingerprints).encode()).hexdigest()

    def made_from(self, origin: Database) -> Database:
        """Reuse an already open ``origin`` to avoid listing its table files again."""
        self.origin = origin
        self.source = origin if origin.batch is None else origin.source
        return self

    def keep_listings(self, previous_batch: Database) -> None:
        """Reuse the cached file listings of the layers shared with a previous batch."""
        self._listed = {
            path: previous_batch._listed[path]
            for path in self.paths & previous_batch._listed.keys()
        }

    def require_made_from(self, origin: Database) -> None:
        """Raise `FileExistsError` unless a resumable job built this from the unchanged origin."""
        recorded_origin = self._manifest["origin"]
        if recorded_origin != origin.folder:
            raise FileExistsError(
                f"{self.folder} holds the result of a run on {recorded_origin}"
            )
        if self._manifest["origin_state"] != origin.state:
            raise FileExistsError(
                f"{recorded_origin} has changed since {self.folder} was made from it"
            )

    @property
    def paths(self) -> set[str]:
        """The paths of all layers of the tables written here."""
        return {
            layer.path for name in self.written for layer in self.layers(name).parts
        }

    def path(self, name: str) -> str:
        """Return the path of the table's files, or of its newest layer."""
        if self.source is None:
            return table_path(self.folder, name)
        if name in self.written:
            return table_path(f"{self.folder}/{self._manifest['tables']}", name)
        return self.source.path(name)

    def layers(self, name: str) -> LayeredTable:
        """Return the layers of a table written here. Most tables have a single layer."""
        table_metadata = self._manifest["layers"].get(name)
        if table_metadata is None:
            return LayeredTable([Layer(self.path(name))])
        return LayeredTable(
            **table_metadata
            | {"parts": [Layer(**part) for part in table_metadata["parts"]]}
        )

    def read(
        self, name: str, layer: Layer, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read one layer of a table, applying ``partition_filter`` if the layer is partitioned."""
        if layer.path not in self._listed:
            schema = self._known_schema(name)
            if layer.pool:
                partition_fields = (
                    StructField(column, LongType()) for column in PARTITION_COLUMNS
                )
                schema = StructType([*schema, *partition_fields])
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            self._listed[layer.path] = reader.parquet(layer.path)
        df = self._listed[layer.path]
        if not layer.pool:
            return df
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            *PARTITION_COLUMNS
        )

    def _known_schema(self, name: str) -> StructType | None:
        schema_json = self._manifest["schemas"].get(name)
        return None if schema_json is None else StructType.fromJson(schema_json)

    def __getitem__(self, name: str) -> DataFrame:
        if self.source is not None and name not in self.written:
            return self.source[name]
        if name not in self._frames:
            if name not in self:
                raise KeyError(f"no table {name} in {self.folder}")
            layered_table = self.layers(name)
            base_dfs = [self.source[name]] if layered_table.on_source else []
            layer_dfs = [self.read(name, layer) for layer in layered_table.parts]
            self._frames[name] = merge_layers(base_dfs + layer_dfs, layered_table.key)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self.written or files.exists(self.spark, self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        if self.source is not None:
            return iter(sorted({*self.written, *self.source}))
        entries = files.children(self.spark, self.folder)
        return (
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


class DeclaredTables(Database):
    """The tables in a folder, read with their declared schemas.

    Read-only jobs use this view. Dropped legacy columns read as null, so those jobs run unchanged
    before and after a migration.
    """

    def _known_schema(self, name: str) -> StructType | None:
        return declared_schema(name) if name in SCHEMAS else super()._known_schema(name)
