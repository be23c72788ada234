"""Loading batches into targets: overwrite, append, the four merge methods and file targets.

A target is a folder of versions. Each load writes a complete new version folder and then a
one-row commit record; readers resolve the newest committed full version plus the appends
committed after it. A target is therefore never overwritten while it is read, a failed load
leaves the previous version in place, and a reader sees the old or the new table, never a mix.
Parquet has no ``MERGE``; merges are joins on the key, planned so that a small batch is
broadcast (after its size was measured) and a large one is hash-joined.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass
from typing import Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowload.functions.types import is_widening
from flowload.session import join_path
from flowload.spec import MERGE_METHODS

COMMIT_SCHEMA = "version long, kind string, path string, info string"

AUDIT_SCHEMA = ("table_name string, rows_before bigint, rows_extracted bigint, inserted bigint, updated bigint, "
                "deleted bigint, rows_after bigint, zero_rows boolean")

# Batches whose Parquet files are at most this large are broadcast in a merge.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


class LoadError(RuntimeError):
    """A load was refused; the target keeps its previous version."""


@dataclass(frozen=True)
class Version:
    version: int
    kind: str  # full | append | link | note | removed
    path: str
    info: Optional[str] = None

    @property
    def details(self) -> dict:
        return json.loads(self.info) if self.info else {}


class Target:
    """A versioned Parquet target at ``root``.

    One writer at a time: a load takes the next version number from the commit log it has read,
    so two concurrent writers would have to be serialised by the scheduler that runs them.
    """

    def __init__(self, spark: SparkSession, root: str, name: Optional[str] = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or self.root.rsplit("/", 1)[-1]
        self._versions: Optional[list[Version]] = None
        self._written: set[str] = set()

    # -- versions -------------------------------------------------------------------------
    def versions(self) -> list[Version]:
        """Committed versions; read once from the commit log, then kept current by this writer."""
        if self._versions is None:
            self._versions = self._read_versions()
        return list(self._versions)

    def refresh(self) -> None:
        """Forget the cached commit log (another writer may have committed)."""
        self._versions = None

    def _read_versions(self) -> list[Version]:
        try:
            rows = (self.spark.read.schema(COMMIT_SCHEMA)
                    .json(join_path(self.root, "commits", "*")).collect())
        except Exception as exc:  # no commit folder yet: an empty target
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((Version(r.version, r.kind, r.path, r.info) for r in rows), key=lambda v: v.version)

    def current_version(self) -> int:
        versions = self.versions()
        return versions[-1].version if versions else 0

    def is_committed(self, version: int) -> bool:
        return any(v.version == version for v in self.versions())

    def live_versions(self) -> list[Version]:
        """The newest full version and the appends after it."""
        versions = [v for v in self.versions() if v.kind not in ("note", "removed")]
        base = max((i for i, v in enumerate(versions) if v.kind in ("full", "link")), default=0)
        return versions[base:]

    def as_of(self, version: int) -> "Target":
        """The target as it was after ``version``, for reading only."""
        if version not in [v.version for v in self.versions() if v.kind != "removed"]:
            raise LoadError(f"{self.name} has no version {version}")
        earlier = Target(self.spark, self.root, self.name)
        earlier._versions = [v for v in self.versions() if v.version <= version]
        return earlier

    def forget(self, version: Version) -> None:
        """Let no reader use the files of ``version`` any more; what was recorded with it stays."""
        self._commit(version.version, "removed", version.path, version.details)

    def has_written(self, path: str) -> bool:
        """Whether this object has written the files at ``path``."""
        return any(path == own or path.startswith(own + "/") for own in self._written)

    def live_paths(self) -> list[str]:
        return [v.path for v in self.live_versions()]

    def partition_columns(self) -> list[str]:
        """Columns that the newest full version is partitioned by."""
        live = self.live_versions()
        return live[0].details.get("partition_by", []) if live else []

    def exists(self) -> bool:
        return bool(self.live_versions())

    def read(self, schema: Optional[T.StructType] = None) -> Optional[DataFrame]:
        """Current contents; ``None`` for a target never loaded unless ``schema`` is given.

        Versions that differ in columns, types or partitioning are read one by one; columns that a
        version lacks are null there, and types are the widest of all.
        """
        live = self.live_versions()
        if not live:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        if not any("schema" in v.details for v in live):
            return self.spark.read.parquet(*[v.path for v in live])
        frames = [self._read_version(v) for v in live]
        table = frames[0].schema
        for frame in frames[1:]:
            table = widened_schema(table, frame.schema)
        return union_all([fit_schema(frame, table) for frame in frames])

    def _read_version(self, version: Version) -> DataFrame:
        if "schema" not in version.details:
            return self.spark.read.parquet(version.path)
        own = T.StructType.fromJson(version.details["schema"])
        return self.spark.read.schema(own).parquet(version.path).select(*own.fieldNames())

    def _commit(self, version: int, kind: str, path: str, info: Optional[dict] = None) -> int:
        text = json.dumps(info, default=str, sort_keys=True) if info else None
        # Made of literals: rows that come from Python would start a Python worker for every commit.
        record = self.spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias("version"), F.lit(kind).alias("kind"),
                                                     F.lit(path).alias("path"), F.lit(text).cast("string").alias("info"))
        record.write.mode("overwrite").json(join_path(self.root, "commits", f"{version:010d}"))
        if self._versions is not None:
            self._versions = sorted([v for v in self._versions if v.version != version]
                                    + [Version(version, kind, path, text)], key=lambda v: v.version)
        return version

    def latest_info(self, key: str):
        """The newest value of ``key`` recorded with a commit (a marker, an offset, a status)."""
        for v in reversed(self.versions()):
            if key in v.details:
                return v.details[key]
        return None

    def history(self) -> DataFrame:
        """The commit log: one row per committed version with its kind, data path and the JSON
        recorded with it (markers, offsets, statuses, audits)."""
        return self.spark.createDataFrame([(v.version, v.kind, v.path, v.info) for v in self.versions()],
                                          COMMIT_SCHEMA)

    def audit_rows(self) -> DataFrame:
        """Load-audit rows recorded with the commits, one per audited load."""
        rows = [dict(v.details["audit"], version=v.version) for v in self.versions() if "audit" in v.details]
        return self.spark.createDataFrame(rows, AUDIT_SCHEMA + ", version long")

    def _data_path(self, version: int, kind: str) -> str:
        return join_path(self.root, "data", f"v={version:010d}-{kind}")

    def write(self, df: DataFrame, kind: str = "full", version: Optional[int] = None,
              partition_by: Sequence[str] = (), rows_per_file: Optional[int] = None,
              sort_within: Sequence[str] = (), info: Optional[dict] = None, keep_schema: bool = False) -> int:
        """Write ``df`` as a new version and commit it; a committed ``version`` is not rewritten.

        ``keep_schema`` records the schema with the commit, for a version unlike those before it.
        """
        if version is None:
            version = self.current_version() + 1
        elif self.is_committed(version):
            return version
        path = self.write_data(df, kind, version, partition_by, rows_per_file, sort_within)
        if partition_by or keep_schema:
            info = dict(info or {}, **layout(df, partition_by))
        return self._commit(version, kind, path, info)

    def write_data(self, df: DataFrame, kind: str, version: int, partition_by: Sequence[str] = (),
                   rows_per_file: Optional[int] = None, sort_within: Sequence[str] = ()) -> str:
        """Write a version's files without committing them (readers do not see them yet)."""
        return self.write_files(df, self._data_path(version, kind), partition_by, rows_per_file, sort_within)

    def write_files(self, df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    rows_per_file: Optional[int] = None, sort_within: Sequence[str] = ()) -> str:
        self._written.add(path)
        writer_df = spread_by_partition(df, partition_by) if partition_by else df
        writer_df = writer_df.sortWithinPartitions(*sort_within) if sort_within else writer_df
        writer = writer_df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", int(rows_per_file))
        writer.parquet(path)
        return path

    def link(self, path: str, version: Optional[int] = None, info: Optional[dict] = None) -> int:
        """Switch the target to a table built aside at ``path`` in one commit."""
        version = version or self.current_version() + 1
        return self._commit(version, "link", path, info)

    def note(self, info: dict) -> int:
        """Record something about the target (a marker that moves on) without changing its rows."""
        return self._commit(self.current_version() + 1, "note", "", info)

    def staging_path(self) -> str:
        path = join_path(self.root, "staging", uuid.uuid4().hex[:12])
        self._written.add(path)
        return path


def layout(df: DataFrame, partition_by: Sequence[str]) -> dict:
    """What a commit records of a version that cannot be read together with others."""
    return {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}


def widened_schema(table: T.StructType, batch: T.StructType) -> T.StructType:
    """The table's columns, each with the wider of both types, then the batch's new columns.

    Types that do not fit one another are refused, and so is a change to text.
    """
    found = {f.name: f.dataType for f in table.fields}
    for f in batch.fields:
        old = found.setdefault(f.name, f.dataType)
        if is_widening(f.dataType, old):
            continue
        if isinstance(f.dataType, T.StringType) or not is_widening(old, f.dataType):
            raise LoadError(f"column {f.name}: batch type {f.dataType.simpleString()} does not fit target type "
                            f"{old.simpleString()}")
        found[f.name] = f.dataType
    return T.StructType([T.StructField(name, dtype) for name, dtype in found.items()])


def fit_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema``; missing columns are null."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage and fixing its rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (file listing only, no data read)."""
    row = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
           .agg(F.sum("length").alias("n")).collect()[0])
    return int(row.n or 0)


# Rows a partitioned write puts in one file at most (a hot partition value is split by this).
DEFAULT_ROWS_PER_FILE = 2_000_000
# Partition-value tables up to this many rows are broadcast when rows are salted for a write.
MAX_BROADCAST_VALUES = 1_000_000


def spread_by_partition(df: DataFrame, partition_by: Sequence[str],
                        rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Shuffle rows for a write partitioned by ``partition_by`` so that no task writes more than
    about ``rows_per_file`` rows of one partition value.

    Rows per value come from one aggregate over the partition columns only; a value with ``n``
    rows gets ``ceil(n / rows_per_file)`` slices, and each row goes to slice
    ``hash(row) mod slices``. The slice depends only on the row, so a retried task sends every row
    to the same place again. A day holding a third of the table is thus written by many tasks,
    while small values stay in one file each. The number of tasks follows the rows, so thousands of
    small values do not need as many tasks.
    """
    cols = list(partition_by)
    helper = [f"_pv{i}" for i in range(len(cols))]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    slices = counted.select(*[F.col(c).alias(h) for c, h in zip(cols, helper)],
                            F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(int(rows_per_file)))).cast("int").alias("_slices"))
    stats = counted.agg(F.count(F.lit(1)).alias("values"), F.sum("_rows").alias("rows")).first()
    if not stats.values:
        return df
    side = F.broadcast(slices) if stats.values <= MAX_BROADCAST_VALUES else slices
    cond = None
    for c, h in zip(cols, helper):
        one = F.col(c).eqNullSafe(F.col(h))
        cond = one if cond is None else cond & one
    hashable = [F.col(f.name) for f in df.schema.fields if _orderable(f.dataType)] or [F.lit(0)]
    salted = (df.join(side, cond, "inner")
              .withColumn("_salt", F.pmod(F.xxhash64(*hashable), F.col("_slices"))))
    # Twice the full files: no fewer than the slices of the values that are split.
    n = max(2 * math.ceil(stats.rows / rows_per_file), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return salted.repartition(n, *[F.col(c) for c in cols], F.col("_salt")).select(*df.columns)


# ---------------------------------------------------------------------------------------------
# overwrite / append
# ---------------------------------------------------------------------------------------------

def load_overwrite(target: Target, df: DataFrame, info: Optional[dict] = None, **write_opts) -> int:
    """Replace the target's contents with ``df`` as a new version.

    ``df`` may be derived from the target itself: the old version's files stay untouched.
    """
    return target.write(df, "full", info=info, **write_opts)


def load_append(target: Target, df: DataFrame, version: Optional[int] = None, info: Optional[dict] = None) -> int:
    """Add ``df``'s rows without any duplicate check.

    New columns are null on the older rows, and a wider type widens the column; a type that does
    not fit is refused before anything is written. Only the new rows are written. ``info`` (a
    marker, the micro-batch of a stream) is recorded with the same commit.
    """
    if version is not None and target.is_committed(version):
        return version
    current = target.read()
    if current is None:
        return target.write(df, "append", version=version, info=info)
    widened_schema(current.schema, df.schema)
    same = [(f.name, f.dataType) for f in current.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
    parts = [c for c in target.partition_columns() if c in df.columns]
    return target.write(df, "append", version=version, partition_by=parts, keep_schema=not same, info=info)


# ---------------------------------------------------------------------------------------------
# de-duplication, key checks, schema alignment
# ---------------------------------------------------------------------------------------------

def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType if hasattr(T, "VariantType") else T.MapType)):
        return False
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    return True


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (descending, nulls last); remaining ties
    are broken by all other columns, so the choice is fixed and exact repeats collapse.

    With orderable columns this is one ``max(struct)`` aggregation, which combines map-side
    and so stays balanced when one key holds a large share of the rows.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    if all(_orderable(df.schema[c].dataType) for c in rest):
        packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                          F.struct(*[F.col(c) for c in rest]).alias("_row"))
        best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
        return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order_cols],
                                          *[F.col(c).desc_nulls_last() for c in rest
                                            if _orderable(df.schema[c].dataType)])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def one_row_per_key(batch: DataFrame, keys: Sequence[str], order: Optional[Sequence[Column | str]] = None) -> DataFrame:
    """The last row by ``order`` of each key; without an order the greatest by all other columns,
    so the choice is fixed. Rows with a null key all stay."""
    keyless = null_key_filter(keys)
    return dedupe_latest(batch.where(~keyless), keys, order or []).unionByName(batch.where(keyless))


def null_key_filter(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def align_schema(batch: DataFrame, target_schema: T.StructType, add_new_columns: bool = True) -> DataFrame:
    """Fit a batch to a target schema: widen types, refuse narrowing, add or drop new columns.

    Columns the batch lacks are left out here (they stay missing and are null on insert);
    new batch columns are kept when ``add_new_columns``.
    """
    target_types = {f.name: f.dataType for f in target_schema.fields}
    cols = []
    for f in batch.schema.fields:
        if f.name in target_types:
            old = target_types[f.name]
            if f.dataType != old:
                if is_widening(f.dataType, old):
                    cols.append(F.col(f.name).cast(old).alias(f.name))
                else:
                    raise LoadError(f"column {f.name}: batch type {f.dataType.simpleString()} does not "
                                    f"fit target type {old.simpleString()} without narrowing")
            else:
                cols.append(F.col(f.name))
        elif add_new_columns:
            cols.append(F.col(f.name))
    return batch.select(*cols)


def evolve_append(target: Target, batch: DataFrame, add_new_columns: bool = True) -> int:
    """Append a batch whose columns differ from the target's, evolving the target schema.

    New batch columns are added (null on old rows) or, without ``add_new_columns``, left out;
    missing ones are null on the new rows, and a wider type widens the target's column.
    """
    current = target.read()
    if current is not None and not add_new_columns:
        batch = batch.select(*[c for c in batch.columns if c in current.columns])
    return load_append(target, batch)


# ---------------------------------------------------------------------------------------------
# merge family
# ---------------------------------------------------------------------------------------------

def _merged_columns(t_cols: list[str], b_cols: list[str], keys: Sequence[str], method: str,
                    t_present: Column, b_present: Column) -> list[Column]:
    out = [F.col(k) for k in keys]
    for c in t_cols + [c for c in b_cols if c not in t_cols]:
        if c in keys:
            continue
        tc = F.col(f"_t_{c}") if c in t_cols else F.lit(None)
        bc = F.col(f"_b_{c}") if c in b_cols else F.lit(None)
        if method in ("merge", "insert_on_conflict"):
            value = F.when(b_present, bc).otherwise(tc) if c in b_cols else tc
        elif method == "insert_ignore":
            value = F.when(t_present, tc).otherwise(bc)
        elif method in ("delete_insert", "switch_tables"):
            value = F.when(b_present, bc).otherwise(tc)
        else:
            raise LoadError(f"unknown merge method {method!r}")
        out.append(value.alias(c))
    return out


def merge_frames(current: DataFrame, batch: DataFrame, keys: Sequence[str], method: str = "merge",
                 broadcast_batch: bool = False, deletes: Optional[DataFrame] = None) -> DataFrame:
    """The merged table of ``current`` and a key-unique ``batch``.

    ``merge`` / ``insert_on_conflict``: matched keys take the batch's columns and keep the
    others; ``insert_ignore``: matched keys keep the target row; ``delete_insert`` /
    ``switch_tables``: matched target rows are replaced by whole batch rows. Unmatched batch
    rows are inserted with the target-only columns null. Keys in ``deletes`` are removed.
    Null keys never match. Result columns: the target's, then new batch columns, each in the wider
    type of both sides; types that no widening reconciles are refused.
    """
    keys = list(keys)
    t_cols = [c for c in current.columns]
    b_cols = [c for c in batch.columns]
    for k in keys:
        if k not in t_cols or k not in b_cols:
            raise LoadError(f"merge key {k} missing in target or batch")
    types = {f.name: f.dataType for f in widened_schema(current.schema, batch.schema).fields}
    current = current.select(*[F.col(c).cast(types[c]).alias(c) for c in t_cols])
    batch = batch.select(*[F.col(c).cast(types[c]).alias(c) for c in b_cols])
    t = current.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in t_cols if c not in keys],
                       F.lit(True).alias("_t_present"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in b_cols if c not in keys],
                     F.lit(True).alias("_b_present"))
    t_present = F.col("_t_present").isNotNull()
    b_present = F.col("_b_present").isNotNull()
    if method in ("delete_insert", "switch_tables"):
        # Whole rows are replaced, so a key that the target holds twice still gets its batch rows once.
        new_keys = batch.select(*keys)
        kept = current.join(F.broadcast(new_keys) if broadcast_batch else new_keys, keys, "left_anti")
        merged = kept.select(*t_cols).unionByName(batch, allowMissingColumns=True)
        return merged if deletes is None else merged.join(deletes.select(*keys), keys, "left_anti").select(*merged.columns)
    cols = _merged_columns(t_cols, b_cols, keys, method, t_present, b_present)
    if broadcast_batch:
        # target streamed once against the broadcast batch; inserts found from the target's keys
        joined = t.join(F.broadcast(b), keys, "left_outer")
        matched_keys = current.select(*keys).join(F.broadcast(batch.select(*keys)), keys, "left_semi")
        inserts = b.join(matched_keys, keys, "left_anti")
        for c in t_cols:
            if c not in keys:
                inserts = inserts.withColumn(f"_t_{c}", F.lit(None).cast(types[c]))
        inserts = inserts.withColumn("_t_present", F.lit(None).cast("boolean"))
        merged = joined.select(*cols).unionByName(inserts.select(*cols))
    else:
        merged = t.join(b, keys, "full_outer").select(*cols)
    merged = merged.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                             for c in merged.columns])
    if deletes is not None:
        gone = deletes.select(*keys)
        merged = merged.join(gone, keys, "left_anti")
        merged = merged.select(*[c for c in t_cols + [c for c in b_cols if c not in t_cols]])
    return merged


def load_merge(target: Target, batch: DataFrame, keys: Sequence[str], method: str = "merge",
               on_conflict: str = "update", null_keys: str = "error",
               order: Optional[Sequence[Column | str]] = None, deletes: Optional[DataFrame] = None,
               broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, version: Optional[int] = None,
               info: Optional[dict] = None, audit: bool = False) -> int:
    """Merge ``batch`` into ``target`` on ``keys`` with one of the merge methods.

    The batch is de-duplicated per key first (see ``one_row_per_key``), staged
    once, checked for null keys (``null_keys="error"`` fails, ``"insert"`` never matches them)
    and measured: a batch up to ``broadcast_bytes`` on disk is broadcast, a larger one is
    hash-joined with the target. ``switch_tables`` builds the merged table aside and switches
    the target to it in one commit; the other methods commit a new full version. With ``audit``
    the commit records rows before, extracted, inserted, updated, deleted and after; ``info``
    (a marker, an offset) is recorded with the same commit.
    """
    if method not in MERGE_METHODS:
        raise LoadError(f"merge_method {method!r} is not one of {MERGE_METHODS}")
    if on_conflict not in ("update", "nothing"):
        raise LoadError(f"on_conflict {on_conflict!r} must be update or nothing")
    spark = batch.sparkSession
    keys = list(keys)
    batch = one_row_per_key(batch, keys, order)
    stage_path = target.staging_path()
    staged = stage(batch, join_path(stage_path, "batch"))
    stats = staged.agg(F.count(F.lit(1)).alias("n"), F.count_if(null_key_filter(keys)).alias("nulls")).collect()[0]
    if stats.nulls and null_keys == "error":
        raise LoadError(f"{stats.nulls} batch rows have a null key in {keys}")
    small = stored_bytes(spark, join_path(stage_path, "batch")) <= broadcast_bytes
    staged_deletes = None
    if deletes is not None:
        staged_deletes = stage(deletes.select(*keys), join_path(stage_path, "deletes"))
    current = target.read()
    if current is None:
        current = spark.createDataFrame([], staged.schema)
    effective = "insert_ignore" if (method in ("merge", "insert_on_conflict") and on_conflict == "nothing") else method
    merged = merge_frames(current, staged, keys, effective, broadcast_batch=small, deletes=staged_deletes)
    version = version or target.current_version() + 1
    if target.is_committed(version):
        return version
    parts = target.partition_columns()
    if method == "switch_tables":
        path, kind = target.write_files(merged, join_path(stage_path, "table"), parts), "link"
    else:
        path, kind = target.write_data(merged, "full", version, parts), "full"
    details = dict(info or {}, **(layout(merged, parts) if parts else {}))
    if audit:
        details["audit"] = merge_audit(target.name, current, staged, spark.read.parquet(path), keys,
                                       int(stats.n), broadcast=small)
    return target._commit(version, kind, path, details or None)


def _partition_filter(parts: Sequence[str], touched: Sequence[tuple]) -> Column:
    """Rows of the given partition values (nulls matched as values), in a form Spark prunes with."""
    if len(parts) == 1:
        values = [t[0] for t in touched]
        present = [v for v in values if v is not None]
        cond = F.col(parts[0]).isin(*present) if present else F.lit(False)
        return cond | F.col(parts[0]).isNull() if len(present) < len(values) else cond
    cond = F.lit(False)
    for t in touched:
        one = F.lit(True)
        for c, v in zip(parts, t):
            one = one & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | one
    return cond


def merge_partitions(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                     partition_by: Sequence[str], staging: str, method: str = "merge",
                     order: Optional[Sequence[Column | str]] = None,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> list[tuple]:
    """Merge ``batch`` into the Parquet table at ``path`` (partitioned by ``partition_by``),
    rewriting only the partitions the batch touches; returns the touched partition values.

    The partition columns must be determined by the key (an order's creation month, an event's
    day), so a key's current row can only be in the partition its batch row names. The batch is
    de-duplicated (see ``one_row_per_key``) and staged below ``staging``; only the touched partitions of the
    table are read (partition pruning), merged with the batch, staged again, and written back with
    dynamic partition overwrite. The cost follows the touched partitions, not the table. The write
    commits all partitions together when the job succeeds; a failed job changes nothing.
    """
    keys, parts = list(keys), list(partition_by)
    staged = stage(one_row_per_key(batch, keys, order), join_path(staging, "batch"))
    if staged.where(null_key_filter(keys)).limit(1).count():
        raise LoadError(f"batch rows have a null key in {keys}")
    # one row per touched partition: bounded by the table's partition count, not its rows
    touched = [tuple(r) for r in staged.select(*parts).distinct().collect()]
    if not touched:
        return []
    try:
        current = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        current = None
    if current is None:
        staged.write.mode("overwrite").partitionBy(*parts).parquet(path)
        return touched
    small = stored_bytes(spark, join_path(staging, "batch")) <= broadcast_bytes
    affected = current.where(_partition_filter(parts, touched))
    merged = merge_frames(affected, staged, keys, method, broadcast_batch=small)
    rewritten = stage(merged, join_path(staging, "merged"))
    (spread_by_partition(rewritten, parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))
    return touched


def merge_audit(table_name: str, before: DataFrame, batch: DataFrame, after: DataFrame, keys: Sequence[str],
                extracted: Optional[int] = None, broadcast: bool = False) -> dict:
    """Counts of one keyed load: ``updated`` are batch keys already in the target (a semi-join on
    the key columns only), ``inserted`` the other batch keys; with unique keys
    ``deleted = before + inserted - after``. A run that extracted no rows is flagged ``zero_rows``."""
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    matched = (before.select(*keys).join(F.broadcast(batch_keys) if broadcast else batch_keys, keys, "left_semi")
               .select(*keys).distinct())
    parts = [("before", before), ("batch_keys", batch_keys), ("updated", matched), ("after", after)]
    if extracted is None:
        parts.append(("batch", batch))
    # all counts in one job: one single-row aggregate per input, unioned
    counted = None
    for name, frame in parts:
        one = frame.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("what"), "n")
        counted = one if counted is None else counted.unionByName(one)
    n = {r.what: int(r.n) for r in counted.collect()}
    n_before, n_updated, n_after = n["before"], n["updated"], n["after"]
    n_batch = n["batch"] if extracted is None else extracted
    n_inserted = n["batch_keys"] - n_updated
    return {"table_name": table_name, "rows_before": n_before, "rows_extracted": n_batch, "inserted": n_inserted,
            "updated": n_updated, "deleted": n_before + n_inserted - n_after, "rows_after": n_after,
            "zero_rows": n_batch == 0}


def apply_soft_delete(df: DataFrame, flag: str, policy: str = "drop") -> DataFrame:
    """Rows whose delete marker is true are dropped (``drop``) or kept with the flag (``flag``)."""
    if policy == "drop":
        return df.where(~F.coalesce(F.col(flag), F.lit(False)))
    if policy == "flag":
        return df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    raise LoadError(f"soft-delete policy {policy!r} must be drop or flag")


def reconcile_deletes(target: DataFrame, source_keys: DataFrame, keys: Sequence[str]):
    """``(kept, removed)``: target rows whose key still exists at the source, and the others."""
    src = source_keys.select(*keys).distinct()
    return target.join(src, list(keys), "left_semi"), target.join(src, list(keys), "left_anti")


# ---------------------------------------------------------------------------------------------
# file targets
# ---------------------------------------------------------------------------------------------

def export_files(df: DataFrame, path: str, fmt: str = "csv", compression: Optional[str] = None,
                 header: bool = True, rows_per_file: Optional[int] = None,
                 partition_by: Sequence[str] = (), options: Optional[dict] = None) -> str:
    """Write ``df`` as files (csv, json, parquet, orc, text) below ``path``."""
    writer = df.write.mode("overwrite").format(fmt)
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", str(header).lower())
        opts.setdefault("escape", '"')
        opts.setdefault("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if fmt == "json":
        opts.setdefault("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        opts.setdefault("ignoreNullFields", "true")
    if compression:
        opts["compression"] = compression
    if rows_per_file:
        opts["maxRecordsPerFile"] = str(int(rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**opts).save(path)
    return path


def read_exported(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
                  header: bool = True, options: Optional[dict] = None) -> DataFrame:
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", str(header).lower())
        opts.setdefault("escape", '"')
        opts.setdefault("multiLine", "true")
        opts.setdefault("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        opts.setdefault("mode", "FAILFAST")
    if fmt == "json":
        opts.setdefault("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        opts.setdefault("mode", "FAILFAST")
    return spark.read.format(fmt).schema(schema).options(**opts).load(path)


def max_rows_per_file(df_read_back: DataFrame) -> int:
    """Largest row count of any one file a DataFrame was read from."""
    row = (df_read_back.groupBy(F.input_file_name().alias("f")).count()
           .agg(F.max("count").alias("m")).collect()[0])
    return int(row.m or 0)


def stage_by_day(df: DataFrame, root: str, ts_col: str, fmt: str = "parquet", day_col: str = "day",
                 rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> str:
    """File zone partitioned by day: one folder per date of ``ts_col``, holding only its rows;
    a busy day is written as several files (see ``spread_by_partition``)."""
    dated = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    (spread_by_partition(dated, [day_col], rows_per_file)
     .write.mode("overwrite").partitionBy(day_col).format(fmt).save(root))
    return root


def load_partitioned(df: DataFrame, path: str, partition_col: str,
                     rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> str:
    """Dynamic partition overwrite: partitions present in ``df`` are replaced, others stay."""
    (spread_by_partition(df, [partition_col], rows_per_file).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return path


def split_suffix(field: str, interval: str) -> Column:
    """Table-name suffix of the interval a row falls in."""
    col = F.col(field)
    pattern = {"day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}.get(interval)
    if pattern is None:
        raise LoadError(f"split interval {interval!r} must be day, month or year")
    return F.date_format(col, pattern)


def load_split(df: DataFrame, base: str, root: str, field: str, interval: str = "month",
               table_col: str = "target_table") -> str:
    """One target table per interval, written in one job as folders ``target_table=<name>``."""
    named = df.withColumn(table_col, F.concat(F.lit(f"{base}_"), split_suffix(field, interval)))
    spread_by_partition(named, [table_col]).write.mode("overwrite").partitionBy(table_col).parquet(root)
    return root


def split_bad_records(df: DataFrame, is_bad: Column, max_bad_records: int):
    """``(good, bad)``; more than ``max_bad_records`` bad rows fails before anything is loaded."""
    flagged = df.withColumn("_bad", is_bad)
    n_bad = flagged.where("_bad").count()
    if n_bad > max_bad_records:
        raise LoadError(f"{n_bad} bad records exceed max_bad_records={max_bad_records}")
    return flagged.where(~F.col("_bad")).drop("_bad"), flagged.where("_bad").drop("_bad")


def distribute(df: DataFrame, method: Optional[str] = None, columns: Sequence[str] = (),
               partitions: Optional[int] = None) -> DataFrame:
    """A target's distribution: ``hash`` on ``columns`` (rows of a key in one partition),
    ``round_robin`` into ``partitions`` even partitions, or ``None`` to keep the plan's own."""
    if method is None:
        return df
    if method == "hash":
        if not columns:
            raise LoadError("hash distribution needs columns")
        return df.repartition(int(partitions), *columns) if partitions else df.repartition(*columns)
    if method == "round_robin":
        if not partitions:
            raise LoadError("round_robin distribution needs a partition count")
        return df.repartition(int(partitions))
    raise LoadError(f"distribution {method!r} must be hash or round_robin")


def load_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: Optional[dict] = None,
              batch_size: Optional[int] = None, partitions: Optional[int] = None) -> None:
    """Write ``df`` to a relational database table (``append`` or ``overwrite``).

    Every partition writes over its own connection, in batches of ``batch_size`` rows;
    ``partitions`` caps the number of concurrent connections the database sees.
    """
    if mode not in ("append", "overwrite"):
        raise LoadError(f"jdbc mode {mode!r} must be append or overwrite")
    out = df.coalesce(int(partitions)) if partitions else df
    writer = out.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    if batch_size:
        writer = writer.option("batchsize", int(batch_size))
    writer.options(**(properties or {})).save()


# ---------------------------------------------------------------------------------------------
# named dataframes
# ---------------------------------------------------------------------------------------------

def dataframe_store(spark: SparkSession, root: str, name: str) -> Target:
    return Target(spark, join_path(root, name), name)


def write_dataframe(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> int:
    """Store ``df`` under ``name`` for later steps; overwrite replaces, append adds."""
    store = dataframe_store(df.sparkSession, root, name)
    if mode == "overwrite":
        return load_overwrite(store, df)
    if mode == "append":
        return load_append(store, df)
    raise LoadError(f"dataframe mode {mode!r} must be overwrite or append")


def read_dataframe(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = dataframe_store(spark, root, name).read()
    if df is None:
        raise LoadError(f"no dataframe named {name!r} in {root}")
    return df


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
