"""A stored table of distinct spans that takes in new arrivals without being rewritten.

The table is split into parts by the day on which a span started and a hash of its
record, so equal spans always meet in one part, and an arrival day touches the
parts of few days. A merge writes new versions of the parts it touches to a folder of
its own and then commits the list of all live parts. Readers follow the last
committed list, so they never see half a merge. Two merges at a time are
safe: the one that commits second finds that it lost and starts again.

Replaced versions stay on disk, except after a purge, which is there to erase.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.operators.common import snapshot
from tracemill.schemas import CANONICAL_COLUMNS, CANONICAL_SPAN
from tracemill.streaming.commits import attempt_path, commit, committed, committed_attempt, new_attempt

HISTORY = T.StructType([*CANONICAL_SPAN.fields, T.StructField("first_arrival", T.TimestampType())])
DAYS = 4096  # start days with different parts; later ones share them, so dirty times make no endless list
DEFAULT_BUCKETS = 1  # parts of one start day; one for every few hundred MB of its spans keeps them quick to rewrite
DAY_MS = 86_400_000
_LOG = "history"
_LIVE = "start_day int, bucket int, buckets int, attempt string"

Part = tuple[int, int, int, str]  # start day, bucket, number of buckets, attempt


@dataclass(frozen=True)
class SpanHistory:
    """Distinct spans below ``path``; ``buckets`` counts for a new table, a stored one keeps its own."""

    spark: SparkSession
    path: str
    buckets: int = DEFAULT_BUCKETS
    _written: set[Part] = field(default_factory=set, compare=False, repr=False)  # by this object

    def _live(self) -> tuple[int, list[Part]]:
        """Last version and its parts; the list is bounded by ``DAYS`` times the buckets."""
        last = committed(self.spark, self.path, _LOG).orderBy(F.col("batch_id").desc()).first()
        if last is None:
            return -1, []
        rows = self.spark.read.schema(_LIVE).parquet(attempt_path(self.path, "live", *last)).collect()
        return last["batch_id"], [tuple(r) for r in rows]

    def _rows(self, parts: Iterable[Part]) -> DataFrame:
        paths = [self._folder(p) for p in parts]
        if not paths:
            return self.spark.createDataFrame([], HISTORY)
        return self.spark.read.schema(HISTORY).parquet(*paths)

    def _folder(self, part: Part) -> str:
        day, bucket, _, attempt = part
        return os.path.join(self.path, "parts", f"attempt={attempt}", f"start_day={day}", f"bucket={bucket}")

    def read(self) -> DataFrame:
        """All spans: the canonical columns and ``first_arrival``."""
        return self._rows(self._live()[1])

    def merge(self, spans: DataFrame) -> None:
        """Add ``spans`` (canonical columns and ``first_arrival``).

        A span that is there already keeps the earlier arrival, so the same spans
        can be merged again and in any order.
        """
        new = snapshot(_first_arrivals(spans, []), "new-spans")
        while True:
            version, live = self._live()
            buckets = live[0][2] if live else self.buckets
            parted = new.withColumns(_part_of(buckets))
            touched = {tuple(r) for r in parted.select("start_day", "bucket").distinct().collect()}
            if not touched:
                return
            old = self._rows(p for p in live if p[:2] in touched)
            both = old.withColumns(_part_of(buckets)).unionByName(parted).repartition("start_day", "bucket")
            merged = _first_arrivals(both, ["start_day", "bucket"])
            if self._replace(version, live, touched, touched, buckets, merged):
                return

    def purge(self, registered: DataFrame) -> list[str]:
        """Erase all spans whose ``landscape_token`` is not in ``registered``, a table of that column.

        Only parts that hold such spans are rewritten. Replaced versions that this
        object wrote are deleted, so results of an earlier ``read`` must not be
        used any more. Returned are the folders of all others, which still hold
        erased spans until you delete them.
        """
        keep = registered.select("landscape_token").distinct().withColumn("_keep", F.lit(True))
        while True:
            version, live = self._live()
            if not live:
                return self._erase(live)
            place = F.regexp_extract_all("_metadata.file_path", F.lit(r"/start_day=(\d+)/bucket=(\d+)/"), F.lit(0))[0]
            tokens = self._rows(live).groupBy(place.alias("place"), "landscape_token").count()
            places = tokens.join(keep, "landscape_token", "left").groupBy("place").agg(
                F.count("_keep").alias("kept"), F.count_if(F.col("_keep").isNull()).alias("gone")
            )
            found = {tuple(int(x.split("=")[1]) for x in r["place"].strip("/").split("/")): r["kept"] for r in places.where("gone > 0").collect()}
            if not found:
                return self._erase(live)
            rest = self._rows(p for p in live if p[:2] in found).join(keep.drop("_keep"), "landscape_token", "left_semi")
            rest = rest.withColumns(_part_of(live[0][2])).repartition("start_day", "bucket").select(*HISTORY.names, "start_day", "bucket")
            if self._replace(version, live, set(found), {p for p, kept in found.items() if kept}, live[0][2], rest):
                return self._erase(self._live()[1])

    def _erase(self, live: list[Part]) -> list[str]:
        """Delete the replaced parts that this object wrote; returns the folders of the others."""
        def place(folder: str) -> str:
            return folder.rsplit("/parts/", 1)[1]

        every = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "parts", "attempt=*", "start_day=*", "bucket=*"))
        files = every.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        current, own = ({place(self._folder(p)) for p in parts} for parts in (live, self._written))
        replaced = [s.getPath() for s in files.globStatus(every) or [] if place(s.getPath().toString()) not in current]
        for folder in replaced:
            if place(folder.toString()) in own:
                files.delete(folder, True)
        return sorted(f.toString() for f in replaced if place(f.toString()) not in own)

    def _replace(self, version: int, live: list[Part], touched: set, filled: set, buckets: int, rows: DataFrame) -> bool:
        """Write new versions of the touched parts and commit the new list, unless another merge was faster.

        ``filled`` are the touched parts that have rows left.
        """
        attempt = new_attempt()
        new = [(d, b, buckets, attempt) for d, b in sorted(filled)]
        self._written.update(new)
        rows.write.partitionBy("start_day", "bucket").parquet(os.path.join(self.path, "parts", f"attempt={attempt}"))
        parts = [p for p in live if p[:2] not in touched] + new
        self.spark.createDataFrame(parts, _LIVE).coalesce(1).write.parquet(attempt_path(self.path, "live", version + 1, attempt))
        commit(self.spark, self.path, version + 1, attempt, _LOG)
        return committed_attempt(self.spark, self.path, version + 1, _LOG) == attempt


def _part_of(buckets: int) -> dict[str, Column]:
    return {
        "start_day": F.pmod(F.floor(F.col("start_ms") / DAY_MS), F.lit(DAYS)).cast("int"),
        "bucket": F.pmod(F.xxhash64(*CANONICAL_COLUMNS), F.lit(buckets)).cast("int"),
    }


def _first_arrivals(spans: DataFrame, keys: list[str]) -> DataFrame:
    return spans.groupBy(*keys, *CANONICAL_COLUMNS).agg(F.min("first_arrival").alias("first_arrival"))
