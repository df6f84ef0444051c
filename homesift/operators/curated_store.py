"""Keep curated listings current by merging batches of new snapshots into a stored table.

The store holds, for every property seen with a price, its latest priced snapshot together
with the curated figures, in Parquet folders by hash bucket of ``pid``. A manifest, one small
file, names the folder that is live for each bucket. A batch touches only the buckets of the
properties it carries:

1. the batch is reduced to its latest priced snapshot per pid (map-side combined);
2. the stored rows of the touched buckets are read and combined with it, keeping per pid the
   greater (day, snapshot_id), so a late, older snapshot never displaces a newer one;
3. the merged buckets are written to new folders: inserts, updates and, through the
   ``curated`` flag, deletes;
4. a new manifest makes them live, all at once;
5. a marker file records the batch as merged, so a restart skips it.

A crash before step 4 leaves the store as it was, and merging a batch twice gives the same
table, so running the batch again repairs a crash at any point. One process merges at a time.
The curated table is the stored rows whose latest priced snapshot lists at least one school.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.functions import schools as S
from homesift.operators.curation import CURATED_COLUMNS, latest_listing_rows, latest_per_pid, priced
from homesift.sources import tables as T
from homesift.sources.tables import LISTING_COLUMNS

_KEPT = LISTING_COLUMNS + ["snapshot_id", "day"]
PIECES = 64  # parts of a bucket that different tasks may merge; small ones share a task


def _with_figures(latest: DataFrame) -> DataFrame:
    schools = S.parse_schools(F.col("great_schools_rating"), "rating", "distance")
    return (
        latest.withColumn("_schools", schools)
        .withColumn("curated", S.has_elements(F.col("great_schools_rating")))
        .withColumn("max_rating", S.max_rating(F.col("_schools")))
        .withColumn("min_distance", S.min_distance(F.col("_schools")))
        .withColumn("min_distance_num", S.min_distance_num(F.col("_schools")))
        .drop("_schools")
    )


class CuratedStore:
    """A curated-listings table under ``root`` that batches of raw snapshots are merged into.

    ``buckets`` counts for a new store; an existing one keeps the number it was made with.
    Folders that a merge replaces stay for one more merge, for those who still read them.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.manifests = f"{self.root}/manifests"
        self.ledger = f"{self.root}/merged_batches"
        self._written: set[str] = set()  # folders of buckets that this object made
        self._replaced: list[str] = []
        self.buckets, _ = self._state() if self.exists() else (buckets, {})

    def _bucket(self):
        return F.pmod(F.xxhash64("pid"), F.lit(self.buckets)).cast("int")

    def _marker(self, batch_id: str):
        return T._hadoop_path(self.spark, f"{self.ledger}/{batch_id}")

    def is_merged(self, batch_id: str) -> bool:
        path, fs = self._marker(batch_id)
        return fs.exists(path)

    def _versions(self) -> list[int]:
        path, fs = T._hadoop_path(self.spark, self.manifests)
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def exists(self) -> bool:
        return bool(self._versions())

    def _state(self) -> tuple[int, dict[int, str]]:
        """The number of buckets, and the live folder of each bucket that has rows."""
        newest = f"{self.manifests}/{self._versions()[-1]}.json"
        state = json.loads(self.spark.read.text(newest, wholetext=True).first()[0])
        return state["buckets"], {int(b): folder for b, folder in state["live"].items()}

    def _publish(self, live: dict[int, str]) -> None:
        """Make ``live`` the contents of the store by renaming a complete manifest into place."""
        version = max(self._versions(), default=0) + 1
        draft, fs = T._hadoop_path(self.spark, f"{self.manifests}/{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"buckets": self.buckets, "live": live}).encode()))
        out.close()
        final, _ = T._hadoop_path(self.spark, f"{self.manifests}/{version}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another process is merging into {self.root}")

    def _stored(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.data).parquet(*[f"{self.data}/{f}" for f in folders])

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of raw snapshot rows; False when it was merged before."""
        return bool(self.merge_many(batch.withColumn("_batch", F.lit(batch_id)), "_batch", [batch_id]))

    def merge_many(self, rows: DataFrame, batch_col: str, batch_ids: list[str],
                   ledger_ids: dict[str, str] | None = None) -> list[str]:
        """Merge several pending batches in one pass; returns the ids merged now.

        ``rows`` carries the batch id of each row in ``batch_col``. Keeping the greatest
        (day, snapshot_id) per pid is associative and commutative, so one pass over several
        batches leaves the same table as merging them one after the other; each id is
        still recorded, and ids merged before are left out. ``ledger_ids`` may name what a
        batch holds, so that one that has grown since is merged again.
        """
        recorded = {b: (ledger_ids or {}).get(b, b) for b in batch_ids}
        pending = [b for b in batch_ids if not self.is_merged(recorded[b])]
        if not pending:
            return []
        batch = rows.where(F.col(batch_col).isin(pending)).drop(batch_col)
        new = latest_listing_rows(batch).withColumn("bucket", self._bucket()).select(*_KEPT, "bucket")
        touched = [r[0] for r in priced(batch).where("pid is not null").select(self._bucket()).distinct().collect()]
        if touched:
            live = self._state()[1] if self.exists() else {}
            old = [live[b] for b in touched if b in live]
            if old:
                new = new.unionByName(self._stored(old).select(*_KEPT, "bucket"))
            # One shuffle, on parts of buckets: it also serves the per-pid pick inside each part.
            parts = new.withColumn("piece", F.pmod(F.xxhash64("pid", F.lit(1)), F.lit(PIECES))).repartition("bucket", "piece")
            latest = latest_per_pid(parts, _KEPT + ["bucket", "piece"], ["bucket", "piece"]).drop("piece")
            merge = f"merge=m{uuid.uuid4().hex}"
            _with_figures(latest).write.partitionBy("bucket").parquet(f"{self.data}/{merge}")
            fresh = {b: f"{merge}/bucket={b}" for b in touched}
            self._publish(live | fresh)
            for folder in self._replaced:
                T.remove_own_dir(self.spark, f"{self.data}/{folder}")
            self._replaced = [f for f in old if f in self._written]
            self._written = (self._written - set(old)) | set(fresh.values())
        for batch_id in pending:
            path, fs = self._marker(recorded[batch_id])
            fs.create(path, True).close()
        return pending

    def curated(self) -> DataFrame:
        """The curated listings: stored rows whose latest priced snapshot lists a school."""
        if not self.exists():
            return self.spark.createDataFrame([], _curated_schema(self.spark))
        stored = self._stored(list(self._state()[1].values())).where(F.col("curated"))
        return stored.select(*[F.col("day").alias("date") if c == "date" else F.col(c)
                               for c in CURATED_COLUMNS])


def _curated_schema(spark: SparkSession):
    from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType
    fields = []
    for f in T.LISTINGS_DAILY.fields:
        if f.name in LISTING_COLUMNS:
            fields.append(StructField(f.name, DateType() if f.name == "date" else f.dataType))
    fields.sort(key=lambda f: LISTING_COLUMNS.index(f.name))
    fields += [StructField("max_rating", IntegerType()), StructField("min_distance", StringType()),
               StructField("min_distance_num", DoubleType())]
    return StructType(fields)
