"""CSV source and sink with the export's conventions.

Reading takes column names from the header and keeps every column as text:
no schema inference, no ``nullValue`` marker (markers such as ``NA`` are data
and differ by column).  Values containing commas are quoted by the writer and
parsed back intact.  Writing produces a folder that holds one part file with
a header, under one of Spark's save modes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import new_work_dir
from crashlens.sources.files import file_system

#: Bytes of the one file that a task copies into place at most.
SLICE = 64 << 20
WRITE_MODES = ("overwrite", "append", "ignore", "errorifexists")
_MODE_ALIASES = {"error": "errorifexists", "default": "errorifexists"}


def normalize_write_mode(mode: str | None) -> str:
    """Accept a save-mode name in any case; no mode means overwrite."""
    if mode is None or str(mode).strip() == "":
        return "overwrite"
    key = str(mode).strip().lower()
    key = _MODE_ALIASES.get(key, key)
    if key not in WRITE_MODES:
        raise ValueError(f"unknown write mode '{mode}'; expected one of {', '.join(WRITE_MODES)}")
    return key


def read_text_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV with a header line, every column as text.

    Quoted fields may hold commas and doubled quotes.  ``multiline=True``
    also accepts line breaks inside quoted fields, but then every file is read
    by a single task, so it is off by default: large exports stay splittable
    into byte ranges and are read in parallel.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("escape", '"')
        .csv(path)
    )


def _no_empty_lines(df: DataFrame) -> DataFrame:
    if len(df.columns) == 1:
        return df.select(F.coalesce(df[df.columns[0]].cast("string"), F.lit("")).alias(df.columns[0]))
    return df


def write_single_csv(df: DataFrame, path: str, mode: str | None = "overwrite") -> None:
    """Write ``df`` as one CSV part file with a header into folder ``path``.

    One file suits report outputs, which are small aggregates.  The rows are
    moved to the single writing task by a shuffle (``repartition(1)``), not
    by ``coalesce(1)``, which would also pull every stage before the write
    into that one task.  Use :func:`write_large_csv` or
    :func:`write_partitioned_csv` for large tables.

    A null in a one-column result is written as quoted empty text, which reads
    back as null; the writer would otherwise leave the whole line out.
    """
    (
        _no_empty_lines(df).repartition(1)
        .write.mode(normalize_write_mode(mode))
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_partitioned_csv(df: DataFrame, path: str, mode: str | None = "overwrite", header: bool = True) -> None:
    """Write ``df`` as CSV with a header (unless told otherwise), one file per partition."""
    (
        df.write.mode(normalize_write_mode(mode))
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_large_csv(spark: SparkSession, df: DataFrame, path: str, slice_bytes: int = SLICE) -> None:
    """Write ``df`` as one CSV file with a header into the new folder ``path``,
    without moving all rows to one task.

    Every task writes its rows as a part.  Then tasks copy slices of the parts to
    their places in the one file.  That takes a disk which all executors share;
    other stores let only one writer make a file, so there
    :func:`write_single_csv` does it.
    """
    parts = new_work_dir(spark, "csv-parts")
    folder, from_folder = _disk_path(spark, path), _disk_path(spark, parts)
    if folder is None or from_folder is None:
        return write_single_csv(df, path, "errorifexists")
    df = _no_empty_lines(df)
    write_partitioned_csv(df.limit(0).coalesce(1), f"{parts}/header", "errorifexists")
    write_partitioned_csv(df, f"{parts}/rows", "errorifexists", header=False)

    os.makedirs(folder)
    # Readers pass over names with a leading dot, so nobody reads a half-made file.
    unfinished = f"{folder}/.part-00000.csv"
    slices, end = [], 0
    for part in ("header", "rows"):
        for name, size in sorted(data_file_sizes(spark, f"{parts}/{part}").items()):
            file_path = f"{from_folder}/{part}/{name}"
            slices += [(file_path, start, end + start, min(slice_bytes, size - start)) for start in range(0, size, slice_bytes)]
            end += size
    with open(unfinished, "wb") as file:
        file.truncate(end)
    todo = spark.createDataFrame(
        spark.sparkContext.parallelize(slices, len(slices)), "part string, start long, place long, length long"
    )

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open(row["part"], "rb") as source, open(unfinished, "r+b") as target:
                    source.seek(row["start"])
                    target.seek(row["place"])
                    left = row["length"]
                    while left:
                        block = source.read(min(left, 1 << 20))
                        if not block:
                            raise OSError(f"{row['part']} ended early")
                        target.write(block)
                        left -= len(block)
            yield pa.RecordBatch.from_pydict({"copied": batch["length"]})

    copied = todo.mapInArrow(copy, "copied long").agg(F.sum("copied")).first()[0]
    if copied != end:
        raise OSError(f"copied {copied} of {end} bytes to {path}")
    os.rename(unfinished, f"{folder}/part-00000.csv")
    fs, made_here = file_system(spark, parts)
    fs.delete(made_here, True)


def _disk_path(spark: SparkSession, path: str) -> str | None:
    """Where ``path`` lies on a mounted disk, or None if another store holds it."""
    fs, jpath = file_system(spark, path)
    return fs.makeQualified(jpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files in ``folder`` (names not starting with '_' or '.')."""
    return sorted(data_file_sizes(spark, folder))


def data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """The size of each data file in ``folder``, by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    sizes = {st.getPath().getName(): st.getLen() for st in fs.listStatus(path) if st.isFile()}
    return {name: size for name, size in sizes.items() if not name.startswith(("_", "."))}


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as one CSV file with a header into the new folder
    ``folder`` and read it back with every column as text."""
    write_large_csv(spark, df, folder)
    files = data_files(spark, folder)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {folder}, found {len(files)}")
    return read_text_csv(spark, folder)


def write_mode_outcomes(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """For each save mode, write ``df`` to a new folder under ``root``, write it
    again in that mode, and report the rows the folder then holds and whether
    the second write failed."""
    from pyspark.errors import AnalysisException

    outcomes = []
    for mode in WRITE_MODES:
        folder = f"{root.rstrip('/')}/{mode}"
        write_partitioned_csv(df, folder, "errorifexists")
        failed = False
        try:
            write_partitioned_csv(df, folder, mode.upper())
        except AnalysisException:
            failed = True
        rows = read_text_csv(spark, folder).count()
        outcomes.append((mode, rows, failed))
    return spark.createDataFrame(outcomes, "mode string, rows_after bigint, failed boolean")
