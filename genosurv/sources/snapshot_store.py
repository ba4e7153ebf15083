"""A stored table of current sequences to which a merge adds a dump's rows without moving the others.

A dump's rows are written once, as they come, each with its place: the merge and
a number. An index holds each accession's current place. It is split by the
accession's hash, and a merge writes anew the parts that have accessions of the
dump; these are narrow rows. To read the table, one bit for each stored row is sent
to the tasks, so that whole rows are never shuffled.

The log (``<path>/_log``) names the folders of a merge and is the commit point: it
gets its entry after all else is written, so a merge that was stopped is done again
from the start and never seen half done. Nothing is deleted, so the table can be
read as it was after every merge. That makes a feed of changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.operators.dumps import VERSION_KEYS, with_dump_date
from genosurv.session import exists
from genosurv.sources.metadata import METADATA_COLUMNS

#: Accessions of each part of the index when a store is begun, about, and the fewest parts, which are merged side by side.
PART_ROWS, FEWEST_PARTS = 500_000, 8
PART = "_part"
#: A stored row's place: its merge and its number there.
PLACE = ["_version", "_row"]
_ROWS = ", ".join(f"{c} string" for c in METADATA_COLUMNS) + ", _version int, _row long"
_INDEX = "accession_id string, dump_date date, _version int, _row long"
_LOG = "version int, source_file string, parts int, folders map<int,string>, rows string"
#: Rows whose bits are kept together.
BLOCK_ROWS = 32_768


class SnapshotStore:
    """One row for each accession, its chosen version from the latest dump that has it.

    ``parts`` is the number of parts of a new store's index; by default it follows
    the size of the first dump. A store keeps the number that it was begun with.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int | None = None):
        self.spark, self.path, self._parts = spark, path.rstrip("/"), parts

    def log(self) -> list:
        """The merges so far, in order; one entry for each dump file."""
        path = f"{self.path}/_log"
        entries = sorted(self.spark.read.schema(_LOG).parquet(path).collect()) if exists(self.spark, path) else []
        if any(e.rows is None for e in entries):
            raise ValueError(f"{self.path} has no index of its rows, as earlier releases wrote it: merge its dumps into a new store")
        return entries

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of every part of the index, now or after an earlier merge."""
        found = {}
        for entry in self.log():
            if version is None or entry.version <= version:
                found |= entry.folders
        return found

    def _index(self, version: int | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        paths = [f"{self.path}/{f}" for p, f in self.folders(version).items() if parts is None or p in parts]
        return self.spark.read.schema(_INDEX).parquet(*paths) if paths else self.spark.createDataFrame([], _INDEX)

    def _rows(self, *more: str) -> DataFrame:
        """All rows that were ever merged, and those in the folders ``more``."""
        paths = [f"{self.path}/{f}" for f in sorted({e.rows for e in self.log()} | {*more})]
        return self.spark.read.schema(_ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], _ROWS)

    def read(self, version: int | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        """The table, or some of its parts, now or after an earlier merge."""
        return _marked(self._rows(), current=self._index(version, parts)).filter("current = 1").select(*METADATA_COLUMNS)

    def merge(self, rows: DataFrame, files: Sequence[str]) -> bool:
        """Merge the rows of dump ``files``, unless they are merged already; tells whether anything was done."""
        log = self.log()
        if {e.source_file for e in log} >= set(files):
            return False
        version = log[-1].version + 1 if log else 0
        folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        place = F.lit(version).alias("_version"), F.monotonically_increasing_id().alias("_row")
        rows.select(*METADATA_COLUMNS, *place).write.mode("errorifexists").parquet(f"{self.path}/{folder}/rows")
        added = with_dump_date(self.spark.read.schema(_ROWS).parquet(f"{self.path}/{folder}/rows")).select("accession_id", "dump_date", *PLACE)
        parts = log[0].parts if log else self._parts or max(FEWEST_PARTS, added.count() // PART_ROWS)
        part = F.pmod(F.xxhash64("accession_id"), F.lit(parts)).cast("int").alias(PART)
        touched = [r[PART] for r in added.select(part).distinct().collect()]
        stored = self._index(parts=touched)
        found = _marked(stored.unionByName(added), outdone=self._outdone(stored, added, f"{folder}/rows")).filter("outdone = 0").select("*", part)
        # Entries of a part are brought together, so that it is written as one file.
        latest = found.repartition(2 * len(touched) + 1, PART).groupBy(PART, "accession_id").agg(F.max(F.struct("dump_date", *PLACE)).alias("_v"))
        latest.select(PART, "accession_id", "_v.*").write.partitionBy(PART).parquet(f"{self.path}/{folder}/index")
        written = {p: f"{folder}/index/{PART}={p}" for p in touched}
        entries = self.spark.createDataFrame([(version, f, parts, written, f"{folder}/rows") for f in files], _LOG)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return True

    def _outdone(self, stored: DataFrame, added: DataFrame, folder: str) -> DataFrame:
        """Places of rows that give way to another one of their accession and dump date; only such rows are compared whole."""
        dates = added.select(F.col("dump_date").alias("_date")).distinct()
        found = added.unionByName(stored.join(F.broadcast(dates), F.col("dump_date").eqNullSafe(F.col("_date")), "left_semi"))
        several = found.groupBy(F.col("accession_id").alias("_id"), F.col("dump_date").alias("_date")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        same = F.col("accession_id").eqNullSafe(F.col("_id")) & F.col("dump_date").eqNullSafe(F.col("_date"))
        rivals = found.join(several, same, "left_semi")
        whole = with_dump_date(_marked(self._rows(folder), rival=rivals).filter("rival = 1"))
        order = F.struct(*VERSION_KEYS, *(c for c in METADATA_COLUMNS if c not in VERSION_KEYS), *PLACE)
        best = whole.groupBy("accession_id", "dump_date").agg(F.max(order).alias("_v")).select("_v._version", "_v._row")
        return rivals.select(*PLACE).join(best, PLACE, "left_anti")

    def changes(self, version: int) -> DataFrame:
        """Rows that a merge made current, with ``change`` 1, and those that it replaced, with -1."""
        parts = [p for e in self.log() if e.version == version for p in e.folders]
        rows = _marked(self._rows(), now=self._index(version, parts), before=self._index(version - 1, parts))
        return rows.withColumn("change", F.col("now") - F.col("before")).filter("change <> 0").select(*METADATA_COLUMNS, "change")


def _marked(rows: DataFrame, **places: DataFrame) -> DataFrame:
    """Stored rows with a column for each set of places: 1 for a row that is in it, else 0.

    The sets are sent to all tasks, as a bit for each stored row, so the rows stay where they are.
    """
    block, bit = F.expr(f"_row div {BLOCK_ROWS}").alias("_block"), F.expr(f"cast(_row % {BLOCK_ROWS} as int)")
    sets = None
    for name, places_of in places.items():
        dealt = places_of.select("_version", block, bit.alias("_bit")).repartition("_version", "_block")
        bits = dealt.groupBy("_version", "_block").agg(F.bitmap_construct_agg("_bit").alias(name))
        sets = bits if sets is None else sets.join(bits, ["_version", "_block"], "full")
    return rows.select("*", block).join(F.broadcast(sets), ["_version", "_block"], "left").withColumns({name: _bit(name, bit) for name in places})


def _bit(bits: str, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, bit % 8).cast("int"), F.lit(0))
