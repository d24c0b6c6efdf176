"""Session helpers: where a run keeps its tables, and safe default settings."""

from __future__ import annotations

import re
import uuid
import weakref
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[a-z][a-z0-9_]*$")
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables written by a run live below this folder so that every executor can
    read them and so that they survive the loss of any single executor.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running a job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the session's shared folder for ``DataFrame.checkpoint``."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read from there.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors,
    but it computes the rows once instead of twice, and the planner knows
    the size of what it reads.
    """
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/rows_{uuid.uuid4().hex}"
    rows.write.parquet(path)
    read = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _written[read] = path
    return read


def discard(rows: DataFrame) -> None:
    """Remove the files that ``stored`` wrote for these rows, once nothing reads them any more."""
    path = _written.pop(rows, None)
    if path is not None:
        folder = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(rows.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@dataclass
class Lakehouse:
    """Names and locations of the bronze, silver and gold databases of one deployment.

    ``prefix`` keeps several deployments (or test runs) apart in one catalog;
    ``root`` is the storage folder holding the databases.
    """

    spark: SparkSession
    root: str
    prefix: str = "paddock"
    _ready: set = field(default_factory=set, repr=False)

    LAYERS = ("bronze", "silver", "gold", "ops")

    def __post_init__(self) -> None:
        if not _NAME.match(self.prefix):
            raise ValueError(f"invalid lakehouse prefix {self.prefix!r}")
        self.root = self.root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Lakehouse":
        """A new, empty lakehouse below the session's shared folder."""
        ensure_checkpoint_dir(spark)
        tag = f"{label}_{uuid.uuid4().hex[:10]}"
        return cls(spark, f"{shared_root(spark)}/paddock/{tag}", prefix=f"pdk_{tag}")

    def database(self, layer: str) -> str:
        if layer not in self.LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        db = f"{self.prefix}_{layer}"
        if db not in self._ready:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}.db'"
            )
            self._ready.add(db)
        return db

    def table(self, layer: str, entity: str) -> str:
        if not _NAME.match(entity):
            raise ValueError(f"invalid table name {entity!r}")
        return f"{self.database(layer)}.{entity}"

    def path(self, *parts: str) -> str:
        """A folder below the lakehouse root (stream checkpoints, landing copies)."""
        return "/".join([self.root, *parts])
