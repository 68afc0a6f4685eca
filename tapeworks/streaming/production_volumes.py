"""Production volumes as a stream, upserted into the lease-month fact table.

Each file arriving in the input folder is one complete volume (one
``source_file``) of production records. Every micro-batch is decoded and
checked volume by volume (see :mod:`tapeworks.plans.deliveries`), and the rows
of accepted volumes are appended to a history that keeps each row's volume.
Volumes that break a hard rule are noted there with the reason. The current
state is the row of the latest volume per lease-month, taken when reading, so
the cost of a batch follows its volumes and the order of arrival is free.

Each volume counts once, whenever the stream stops: a batch is one Parquet
write into a folder of its own, complete when Spark has left its success
marker. A replayed batch finds the complete folder and does nothing; without
one it writes a new folder, and the unfinished one is never read.

Batches are merged in levels: every 16 of them into one folder, every 16 of
those into a larger one, and so on. A read opens a number of folders that grows
with the logarithm of the batches. A merge keeps the latest row per lease-month
apart from the rows that it replaces, so that reading the current state skips
the replaced ones. Merges add folders and remove none; a missing or unfinished
merge only means that its parts are read instead.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.operators.hierarchy import DEFAULT_BLOCK_SIZE
from tapeworks.plans.curated import OIL_PRODUCTION_COLUMNS
from tapeworks.plans.deliveries import KEYS, OIL_PRODUCTION_SCHEMA, check_deliveries, latest_rows
from tapeworks.sinks.catalog import written
from tapeworks.sources.tape_tables import RECORD_SCHEMA

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = f"source_file string, reason string, {OIL_PRODUCTION_SCHEMA}"
LOGGED = ["oil_production_bbl", "casinghead_gas_mcf", "present_oil_status_bbl"]
# Rows the stream starts from count as older than every volume.
BASE = ""
# Folders that one merge takes together.
MERGED_TOGETHER = 16


class VolumeHistory:
    """The rows of every applied volume, one folder per batch and per merge below ``root``."""

    def __init__(self, spark: SparkSession, root: str, merged_together: int = MERGED_TOGETHER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged_together = merged_together

    def _names(self, pattern: str) -> list[str]:
        """Paths below ``root`` that match; only names are listed."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().toString() for f in found or [])

    def _complete(self, folder: str) -> list[str]:
        """The first attempt at ``folder`` that has a success marker, if any."""
        return [name.removesuffix("/_SUCCESS") for name in self._names(f"{folder}/*/_SUCCESS")][:1]

    def applied(self, batch: str) -> bool:
        return bool(self._complete(f"applied/{batch}"))

    def _folders(self, first: int = 0, last: int | None = None) -> tuple[list[str], list[str]]:
        """Folders that hold every batch from ``first`` to ``last`` once: those with latest rows, and those with replaced ones."""
        latest: list[str] = []
        replaced: list[str] = []
        done: list[range] = []
        spans = [tuple(map(int, name.rsplit("/", 1)[1].split("-"))) for name in self._names("merged/*")]
        for begin, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            if begin < first or (last is not None and end > last) or any(begin in d for d in done):
                continue
            # The latest rows are written last, so their marker stands for the whole merge.
            for marker in self._names(f"merged/{begin}-{end}/*/latest/_SUCCESS")[:1]:
                attempt = marker.removesuffix("/latest/_SUCCESS")
                latest.append(f"{attempt}/latest")
                replaced.append(f"{attempt}/replaced")
                done.append(range(begin, end + 1))
        for name in self._names("applied/[0-9]*"):
            batch = name.rsplit("/", 1)[1]
            if int(batch) >= first and (last is None or int(batch) <= last) and not any(int(batch) in d for d in done):
                latest += self._complete(f"applied/{batch}")
        return latest, replaced

    def append(self, batch: str, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.root}/applied/{batch}/{uuid.uuid4().hex}")

    def start_from(self, rows: DataFrame) -> None:
        """Make ``rows`` the state before the first volume, unless an earlier run has done so."""
        if not self.applied("base"):
            self.append("base", rows.select(F.lit(BASE).alias("source_file"), F.lit(None).cast("string").alias("reason"), "*"))

    def merge(self, batch: int) -> None:
        """Merge the folders of every level that ``batch`` fills up."""
        width = self.merged_together
        while (batch + 1) % width == 0:
            first = batch + 1 - width
            latest, replaced = self._folders(first, batch)
            entries = self._read(latest)
            rows = entries.where(F.col("reason").isNull())
            place = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.desc("source_file")))
            placed = written(rows.withColumn("place", place), f"{self.root}/merging/{uuid.uuid4().hex}")
            attempt = f"{self.root}/merged/{first}-{batch}/{uuid.uuid4().hex}"
            older = placed.where("place > 1").drop("place")
            written(older.unionByName(self._read(replaced)) if replaced else older, f"{attempt}/replaced")
            written(placed.where("place = 1").drop("place").unionByName(entries.where(F.col("reason").isNotNull())), f"{attempt}/latest")
            width *= self.merged_together

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(*folders)

    def _latest(self) -> DataFrame:
        """The entries that no merge has found replaced."""
        return self._read(self._complete("applied/base") + self._folders()[0])

    def rows(self) -> DataFrame:
        latest, replaced = self._folders()
        entries = self._read(self._complete("applied/base") + latest + replaced)
        return entries.where(F.col("reason").isNull()).drop("reason")

    def state(self) -> DataFrame:
        """One row per lease-month, that of its latest volume."""
        return latest_rows(self._latest().where(F.col("reason").isNull()))

    def rejected(self) -> DataFrame:
        """Volumes set aside, with the rules they break."""
        return self._latest().where(F.col("reason").isNotNull()).select("source_file", "reason")

    def changes(self) -> DataFrame:
        """Lease-months that a volume added or restated, with the figures before and after."""
        in_order = Window.partitionBy(*KEYS).orderBy("source_file")
        whole = F.struct(*[c for c in OIL_PRODUCTION_COLUMNS if c not in KEYS])
        steps = self.rows().withColumn("new", whole).withColumn("old", F.lag("new").over(in_order))
        changed = steps.where((F.col("source_file") != BASE) & ~F.col("new").eqNullSafe(F.col("old")))
        figures = [c for name in LOGGED for c in (F.col(f"old.{name}").alias(f"old_{name}"), F.col(name))]
        change = F.when(F.col("old").isNull(), "new").otherwise("restated").alias("change")
        return changed.select("source_file", *KEYS, change, *figures)


def apply_volumes(
    spark: SparkSession,
    incoming: str,
    root: str,
    *,
    base: DataFrame | None = None,
    volumes_per_batch: int = 64,
    block_size: int = DEFAULT_BLOCK_SIZE,
    merged_together: int = MERGED_TOGETHER,
) -> VolumeHistory:
    """Apply every volume that has arrived in ``incoming`` to the history at ``root``.

    The stream's checkpoint lives in ``root`` too, so calling this again, also
    after a stop, goes on with the volumes not applied yet. ``base`` holds the
    lease-month rows to start from.
    """
    history = VolumeHistory(spark, root, merged_together)
    if base is not None:
        history.start_from(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:020d}"
        if history.applied(name):
            logger.info("batch %s is already applied", batch_id)
            return
        checked = check_deliveries(batch, block_size=block_size)
        history.append(name, checked.rows.unionByName(checked.rejected, allowMissingColumns=True))
        for volume in checked.rejected.toLocalIterator():
            logger.warning("volume %s set aside: %s", volume["source_file"], volume["reason"])
        history.merge(batch_id)

    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", volumes_per_batch).parquet(incoming)
    (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{history.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return history


def upsert_production_volumes(spark: SparkSession, incoming: str, root: str, **options) -> DataFrame:
    """The lease-month rows after every volume in ``incoming``; options as in :func:`apply_volumes`."""
    return apply_volumes(spark, incoming, root, **options).state()


def log_production_changes(spark: SparkSession, incoming: str, root: str, base: DataFrame, **options) -> DataFrame:
    """What each volume in ``incoming`` adds to or restates in ``base`` and the volumes before it."""
    return apply_volumes(spark, incoming, root, base=base, **options).changes()
