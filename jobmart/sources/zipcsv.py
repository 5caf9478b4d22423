"""Zipped CSV deliveries, decoded on the executors.

A zip archive cannot be split, so the unit of parallelism is the archive:
the listing of archive paths is dealt over the tasks of a shuffle, since
thousands of small archives would cost more in tasks than in decoding, and
``mapInArrow`` streams each archive's single CSV entry through Arrow's
incremental CSV reader.  Memory per task is one CSV block, never the whole
archive, and rows are numbered as they are decoded (``_row``, 1-based file
position) because later steps break ties on file order.

An archive that is corrupt, truncated, or holds zero or several entries
yields one row with ``error`` set and every other field null, so only its
snapshot fails.

Unzipped deliveries (``<snapshot>_<kind>.csv``) decode the same way: each file binds columns by its own header and numbers its own
rows, which Spark's CSV source does not (it binds later files by position).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart import schema as S
from jobmart.functions.snapshots import base_name
from jobmart.session import spread
from jobmart.sources.deliveries import Deliveries, read_companies, read_postings, read_skills

# CSV columns read from each kind of archive (file casing), by header name.
COMPANIES_CSV_COLUMNS = ["general_id", "companyname", "title", "description"]
ARCHIVE_COLUMNS = {
    "postings": S.POSTINGS_SOURCE_COLUMNS,
    "postings_raw": ["general_id", "companyname"],
    "skills": ["general_id", "year_grab_date", "month_grab_date", *S.SKILL_SOURCE_COLUMNS],
}
REQUIRED_COLUMNS = {"postings": S.POSTINGS_REQUIRED, "postings_raw": S.COMPANIES_REQUIRED,
                    "skills": ["general_id", "IDESCOSKILL_LEVEL_3"]}

BLOCK_SIZE = 8 << 20


def output_schema(columns: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("snapshot_id", T.StringType()), T.StructField("_row", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("error", T.StringType())])


def _open(path: str):
    """A seekable binary file for a local path, file: URI or any URI pyarrow
    knows (s3://, hdfs://, gs://, ...)."""
    import pyarrow.fs as pafs

    if "://" not in path and not path.startswith("file:"):
        return open(path, "rb")
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _file_names(header: list[str], columns: list[str], any_case: bool) -> dict[str, str]:
    """The header's name for each of the columns it has."""
    if not any_case:
        return {c: c for c in columns if c in header}
    names = {h.lower(): h for h in reversed(header)}
    return {c: names[c.lower()] for c in columns if c.lower() in names}


def decode_archive(path: str, snapshot_id: str, columns: list[str], delimiter: str = ",",
                   required: list[str] = (), any_case: bool = False,
                   block_size: int = BLOCK_SIZE) -> Iterator:
    """Record batches of one archive: snapshot_id, _row, the requested
    columns (by header name, absent ones null; empty fields null) and error.

    A file without one of the required columns gives an error naming it.
    any_case binds headers regardless of case."""
    import zipfile

    import numpy as np
    import pyarrow as pa
    import pyarrow.csv as pacsv

    schema = pa.schema([("snapshot_id", pa.string()), ("_row", pa.int64())]
                       + [(c, pa.string()) for c in columns] + [("error", pa.string())])

    def error_batch(message: str) -> pa.RecordBatch:
        arrays = [pa.array([snapshot_id]), pa.array([None], pa.int64())]
        arrays += [pa.array([None], pa.string()) for _ in columns]
        arrays += [pa.array([message])]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def reader(stream, size: int, names: list[str] = ()):
        return pacsv.open_csv(
            stream,
            read_options=pacsv.ReadOptions(block_size=size),
            parse_options=pacsv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            convert_options=pacsv.ConvertOptions(
                column_types={n: pa.string() for n in names}, include_columns=list(names),
                strings_can_be_null=True, null_values=[""]))

    def retried(open_stream, read):
        """read(stream, block size); a row longer than a block doubles it."""
        size = block_size
        while True:
            try:
                with open_stream() as stream:
                    yield from read(stream, size)
                return
            except pa.ArrowInvalid as exc:
                if "straddling" not in str(exc) or size >= 1 << 30:
                    raise
                size *= 2

    def rows(open_stream):
        header = next(retried(open_stream, lambda stream, size: iter([reader(stream, size).schema.names])))
        names = _file_names(header, columns, any_case)
        missing = [c for c in required if c not in names]
        if missing:
            yield error_batch(f"{path}: lacks required column(s) {', '.join(missing)}")
            return
        done = 0

        def batches(stream, size: int):
            nonlocal done
            at = 0
            for batch in reader(stream, size, list(names.values())):
                fresh = batch.slice(max(0, done - at))  # earlier rows came before a retry
                at += batch.num_rows
                n = fresh.num_rows
                if n:
                    arrays = [pa.array([snapshot_id] * n, pa.string()), pa.array(np.arange(at - n + 1, at + 1))]
                    arrays += [fresh.column(names[c]) if c in names else pa.nulls(n, pa.string()) for c in columns]
                    done = at
                    yield pa.RecordBatch.from_arrays(arrays + [pa.nulls(n, pa.string())], schema=schema)

        yield from retried(open_stream, batches)

    try:
        if not path.lower().endswith(".zip"):
            yield from rows(lambda: _open(path))
            return
        with _open(path) as raw:
            archive = zipfile.ZipFile(raw)
            entries = [i for i in archive.infolist() if not i.is_dir()]
            if len(entries) != 1:
                yield error_batch(f"{path}: expected one CSV entry, found {len(entries)}")
                return
            yield from rows(lambda: archive.open(entries[0]))
    except Exception as exc:
        yield error_batch(f"{path}: {type(exc).__name__}: {exc}")


def ship_to_workers() -> None:
    """Lets Python workers run this module's decoder without the package
    being installed on them: its functions are pickled by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_zip_csv(archives: DataFrame, columns: list[str], delimiter: str = ",",
                 required: list[str] = (), any_case: bool = False) -> DataFrame:
    """Decoded rows of every archive listed in ``archives`` (columns
    ``path``, ``snapshot_id``), each archive within one task."""
    ship_to_workers()
    paths = spread(archives.select("path", "snapshot_id"), "path")
    cols = list(columns)

    def decode(batches):
        for batch in batches:
            for path, sid in zip(batch.column("path").to_pylist(),
                                 batch.column("snapshot_id").to_pylist()):
                yield from decode_archive(path, sid, cols, delimiter, required, any_case)

    return paths.mapInArrow(decode, output_schema(cols))


HEADER_SCHEMA = "snapshot_id string, kind string, path string, n_entries int, header array<string>, error string"


def read_header(path: str, delimiter: str = ",") -> tuple[int | None, list[str] | None, str | None]:
    """The number of files in an archive, the column names of its only one and
    what is wrong with it.  No more than the first line is decoded."""
    import csv
    import io
    import zipfile

    def names(stream) -> list[str]:
        return next(csv.reader(io.TextIOWrapper(stream, "utf-8-sig", newline=""), delimiter=delimiter), [])

    try:
        with _open(path) as raw:
            if not path.lower().endswith(".zip"):
                return 1, names(raw), None
            archive = zipfile.ZipFile(raw)
            entries = [i for i in archive.infolist() if not i.is_dir()]
            if len(entries) != 1:
                return len(entries), None, f"{path}: expected one CSV entry, found {len(entries)}"
            with archive.open(entries[0]) as stream:
                return 1, names(stream), None
    except Exception as exc:
        return None, None, f"{path}: {type(exc).__name__}: {exc}"


def scan_headers(archives: DataFrame) -> DataFrame:
    """One row per listed file (``path``, ``snapshot_id``, ``kind``) with its
    column names, so that deliveries can be checked before any is decoded."""
    import pyarrow as pa

    ship_to_workers()

    def read(batches):
        for batch in batches:
            rows = [dict(r, n_entries=n, header=names, error=error) for r in batch.to_pylist()
                    for n, names, error in [read_header(r["path"])]]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("snapshot_id", pa.string()), ("kind", pa.string()), ("path", pa.string()),
                    ("n_entries", pa.int32()), ("header", pa.list_(pa.string())), ("error", pa.string())]))

    return spread(archives.select("snapshot_id", "kind", "path"), "path").mapInArrow(read, HEADER_SCHEMA)


def decode_kinds(archives: DataFrame) -> dict[str, DataFrame]:
    """The decoded rows of each kind of listed file; skills headers bind
    regardless of case."""
    return {kind: scan_zip_csv(archives.where(F.col("kind") == kind), columns,
                               required=REQUIRED_COLUMNS[kind], any_case=kind == "skills")
            for kind, columns in ARCHIVE_COLUMNS.items()}


def missing_archives(archives: DataFrame) -> DataFrame:
    """Per snapshot that lacks one of the three kinds, an error naming them."""
    kinds = F.array(*[F.lit(k) for k in sorted(ARCHIVE_COLUMNS)])
    absent = (archives.groupBy("snapshot_id")
              .agg(F.array_except(kinds, F.collect_set("kind")).alias("absent")))
    return absent.where(F.size("absent") > 0).select(
        "snapshot_id", F.concat(F.lit("missing archive(s): "), F.array_join("absent", ", ")).alias("error"))


def decoded_deliveries(archives: DataFrame, decoded: dict[str, DataFrame]) -> Deliveries:
    """Deliveries from decoded rows; what is wrong with files is in errors."""
    errors = missing_archives(archives)
    for df in decoded.values():
        errors = errors.unionByName(df.where(F.col("error").isNotNull()).select("snapshot_id", "error"))
    ok = {k: df.where(F.col("error").isNull()) for k, df in decoded.items()}
    return Deliveries(read_postings(ok["postings"]), read_companies(ok["postings_raw"]),
                      read_skills(ok["skills"]), errors)


def scan_deliveries(archives: DataFrame) -> Deliveries:
    """The three delivery files of the listed archives (``path``,
    ``snapshot_id``, ``kind``), read by column name.  A snapshot fails to load
    when a file is missing, unreadable or lacks a required column."""
    return replace(decoded_deliveries(archives, decode_kinds(archives)), archives=archives)


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Zip archives under a folder with their snapshot and kind (name
    grammar ``<snapshot>_<kind>.zip``); content is never read here."""
    from jobmart.functions.snapshots import archive_columns

    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
               .select("path", F.col("length").alias("size_bytes")))
    a = archive_columns(base_name("path"))
    return (listing.select("path", "size_bytes", a["snapshot_id"].alias("snapshot_id"),
                           a["kind"].alias("kind"))
            .where(F.col("snapshot_id").isNotNull()))


def delivery_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery files under a folder, zipped (``.zip``) or not (``.csv``),
    with their snapshot and kind; content is never read here.  Keep one file
    per snapshot and kind."""
    from jobmart.functions.snapshots import delivery_file_columns

    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{zip,csv}")
               .load(folder).select("path", F.col("length").alias("size_bytes")))
    a = delivery_file_columns(base_name("path"))
    return (listing.select("path", "size_bytes", a["snapshot_id"].alias("snapshot_id"),
                           a["kind"].alias("kind"))
            .where(F.col("snapshot_id").isNotNull()))
