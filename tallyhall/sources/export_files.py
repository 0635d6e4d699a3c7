"""Read chat exports from UTF-8 text files, one export per file.

Lines may end in LF, CR or CRLF, and a leading byte order mark is stripped. Invalid UTF-8 bytes are replaced with
U+FFFD, and compressed files are decompressed. Large files are read in parallel splits, with line numbers still in file
order. When scanning a folder, Spark skips names starting with ``_`` or ``.`` as hidden files, so use such names only
for uploads in progress.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhall.operators.windows import preceding_frame
from tallyhall.schemas import EXPORT
from tallyhall.scratch import new_scoped_path
from tallyhall.session import default_settings, is_local
from tallyhall.sizing import get_input_bytes
from tallyhall.sources import folders

LOCATION = ("file", "file_size", "split")
LEAST_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# Opening a file takes about as long as processing this many bytes. Spark's default is 4 MB.
OPEN_COST_BYTES = 32 * 1024
PATHS_PER_TASK = 10_000
WHOLE_FILE_BYTES = 4 * 1024 * 1024
MAX_NAMED_FILES = 1_000


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as ``league_id, export_id, line_no, line``.

    The ids are parsed from the file path, e.g. ``league_id=7/export_id=12/chat.txt`` or ``league_id=7-export_id=12.txt``.

    Raises:
        ValueError: If two files have the same league and export ids.
    """
    scan_df = scan_folder_recursive(spark, folder, "binaryFile")
    if (
        duplicate := list_input_files(scan_df)
        .groupBy(*_extract_export_ids(F.col("path")))
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"several files hold export {duplicate.export_id} of league {duplicate.league_id}"
        )
    return _read_lines(
        scan_df,
        lambda: scan_folder_recursive(spark, folder, "text"),
        *_extract_export_ids(F.col("_metadata.file_path")),
    )


def read_export_file(
    spark: SparkSession, path: str, league_id: int, export_id: int
) -> DataFrame:
    """Read a single file, regardless of its name, as the export with the given ids.

    Raises:
        FileNotFoundError: If ``path`` is not a file.
    """
    if not folders.is_file(spark, path):
        raise FileNotFoundError(path)
    if (file_name := path.rpartition("/")[2]).startswith(("_", ".")):
        # Spark skips hidden files even when given an explicit path, and some phones name every export _chat.txt.
        folders.copy_file(
            spark, path, path := f"{new_scoped_path(spark)}/export{file_name}"
        )
    scan_df = spark.read.text(_escape_glob(path))
    id_cols = (
        F.lit(value).cast("long").alias(column)
        for column, value in zip(EXPORT, (league_id, export_id))
    )
    return assign_line_numbers(_with_location(scan_df, *id_cols))


def read_named_files(
    spark: SparkSession, folder: str, *, mark_last: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return each ``file_name`` in ``folder``, including empty files, and the lines as ``file_name, line_no, line``.

    ``mark_last`` adds an ``is_last`` column flagging each file's last line. It is null for files that are not read whole.
    """
    scan_df = scan_folder(spark, folder, "binaryFile")
    file_names_df = list_input_files(scan_df).select(
        F.substring_index("path", "/", -1).alias("file_name")
    )
    file_name = _decode_uri(F.col("_metadata.file_name")).alias("file_name")
    return file_names_df, _read_lines(
        scan_df,
        lambda: scan_folder(spark, folder, "text"),
        file_name,
        mark_last=mark_last,
    )


def with_export_location(text_df: DataFrame) -> DataFrame:
    """Add the export ids from the file path and the ``LOCATION`` columns to a batch or streaming text scan."""
    return _with_location(text_df, *_extract_export_ids(F.col("_metadata.file_path")))


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Replace the ``LOCATION`` columns with ``line_no``. Rows must still be in scan order, so do not shuffle them first.

    Lines are numbered within each split in a streaming pass, then offset by the line count of the preceding splits. No
    lines are cached or shuffled. Computing the offsets requires counting the lines of files large enough to be split.
    The offsets are safe to broadcast: one row per split is less than the split metadata Spark already holds.
    """
    spark = df.sparkSession
    if not is_local(spark) and spark.conf.get(LEAST_SPLITS_SETTING, None) is None:
        # Splits depend on the core count. Pin it so losing executors cannot change them between the count and the scan.
        spark.conf.set(LEAST_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    counts_df = (
        df.filter(F.col("file_size") > _get_min_split_bytes(spark))
        .groupBy("file", "split")
        .count()
    )
    preceding_lines = F.sum("count").over(
        preceding_frame(Window.partitionBy("file").orderBy("split"))
    )
    offsets_df = F.broadcast(
        counts_df.select("file", "split", preceding_lines.alias("shift"))
    )

    lines_df = df.drop("file_size")
    numbered_df = lines_df.mapInArrow(
        _number_lines_in_splits,
        StructType([*lines_df.schema, StructField("in_split", LongType())]),
    )
    offset = F.coalesce(
        "shift",
        F.when(F.col("split") == 0, 0),
        F.raise_error("a file was split anew while being read"),
    )
    return numbered_df.join(offsets_df, ["file", "split"], "left").select(
        *df.drop(*LOCATION, "line").columns,
        (offset + F.col("in_split")).alias("line_no"),
        "line",
    )


def scan_folder_recursive(
    spark: SparkSession, folder: str, file_format: str, **options: str
) -> DataFrame:
    """Run ``scan_folder`` with recursive file lookup."""
    return scan_folder(
        spark, folder, file_format, recursiveFileLookup="true", **options
    )


def scan_folder(
    spark: SparkSession, folder: str | list[str], file_format: str, **options: str
) -> DataFrame:
    """Create a scan tuned for many small files, with thousands of files per task and one listing task per core.

    Spark packs files into partitions using the config of the session that loaded them, so a cloned session is used to
    leave the caller's other scans unaffected. The split size is pinned so that filtering out some files does not move
    the split boundaries in the others.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = _get_config_bytes(spark, "openCostInBytes")
    with default_settings(
        scan_session,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)},
    ):
        scan_df = scan_session.read.load(folder, file_format, **options)
    total_cost_bytes = get_input_bytes(scan_df) + OPEN_COST_BYTES * len(
        scan_df._jdf.inputFiles()
    )
    bytes_per_partition = total_cost_bytes // int(
        spark.conf.get(LEAST_SPLITS_SETTING, None) or 2 * num_cores
    )
    split_bytes = min(
        max(bytes_per_partition, min_split_bytes),
        _get_config_bytes(spark, "maxPartitionBytes"),
    )
    for name, value in {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": OPEN_COST_BYTES,
        "minPartitionNum": 1,
    }.items():
        scan_session.conf.set(f"spark.sql.files.{name}", value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, scan_df._jdf.logicalPlan()), spark
    )


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan, including empty files, without opening any."""
    spark = scan_df.sparkSession
    uris = scan_df._jdf.inputFiles()
    # Keep the list in the JVM. Fetching it into Python would take one Py4J call per path.
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_rdd = spark._jsc.sc().parallelize(
        uri_seq, len(uris) // PATHS_PER_TASK + 1, string_encoder.clsTag()
    )
    uri_dataset = spark._jsparkSession.createDataset(uri_rdd, string_encoder)
    path = F.regexp_replace(_decode_uri(F.col("value")), r"^(\w+:)///", "$1/")
    return DataFrame(uri_dataset.toDF(), spark).select(path.alias("path"))


def extract_id_from_path(path: Column, name: str) -> Column:
    """Extract the integer after the last ``name=`` in a path, or null if there is none."""
    return F.regexp_extract(
        F.substring_index(path, f"{name}=", -1), "^-?[0-9]+", 0
    ).try_cast("long")


def _extract_export_ids(path: Column) -> Iterator[Column]:
    for name in EXPORT:
        missing_id_error = F.raise_error(
            F.concat(F.lit(f"no {name}=<number> in the path of "), path)
        )
        yield F.coalesce(extract_id_from_path(path, name), missing_id_error).alias(name)


def _read_lines(
    files_df: DataFrame,
    create_text_scan: Callable[[], DataFrame],
    *export: Column,
    mark_last: bool = False,
) -> DataFrame:
    """Return the numbered lines of the binary file scan ``files_df``, along with the ``export`` columns.

    The text source takes far longer to open a small file than to read it, so it is used only for files that may need
    splitting or decompressing. Up to ``MAX_NAMED_FILES`` are passed by path. Beyond that, ``create_text_scan`` lists
    the folder again.
    """
    spark = files_df.sparkSession
    file_name = F.lower("_metadata.file_name")
    is_small_text = file_name.endswith(".txt") & (
        F.col("_metadata.file_size")
        <= min(WHOLE_FILE_BYTES, _get_min_split_bytes(spark))
    )
    lines_df = _split_into_lines(files_df.filter(is_small_text), *export)
    lines_df = lines_df if mark_last else lines_df.drop("is_last")
    remaining_files = (
        files_df.filter(~is_small_text)
        .select("path")
        .coalesce(1)
        .take(MAX_NAMED_FILES + 1)
    )
    if not remaining_files:
        return lines_df
    if len(remaining_files) <= MAX_NAMED_FILES:
        text_df = scan_folder(
            spark, [_escape_glob(row.path) for row in remaining_files], "text"
        )
    else:
        text_df = create_text_scan().filter(~is_small_text)
    return lines_df.unionByName(
        assign_line_numbers(_with_location(text_df, *export)), allowMissingColumns=True
    )


def _split_into_lines(files_df: DataFrame, *export: Column) -> DataFrame:
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), "^\N{BYTE ORDER MARK}", ""
    )
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    split_df = files_df.select(*export, F.split(text, "\n").alias("pieces"))
    # Text after the final line ending counts as a line only if it is non-empty.
    counted_df = split_df.withColumn(
        "line_count", F.size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    )
    exploded_lines = F.posexplode(F.slice("pieces", 1, F.col("line_count"))).alias(
        "line_no", "line"
    )
    numbered_df = counted_df.select(
        *split_df.columns[:-1], "line_count", exploded_lines
    )
    line_no = F.col("line_no").cast("long") + 1
    return numbered_df.withColumns(
        {"line_no": line_no, "is_last": line_no == F.col("line_count")}
    ).drop("line_count")


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _with_location(text_df: DataFrame, *export: Column) -> DataFrame:
    file_hash = F.xxhash64("_metadata.file_path").alias("file")
    split_start = F.col("_metadata.file_block_start").alias("split")
    return text_df.select(
        *export,
        file_hash,
        "_metadata.file_size",
        split_start,
        F.make_valid_utf8("value").alias("line"),
    )


def _number_lines_in_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_split, last_line_number = None, 0
    for batch in filter(len, batches):
        files = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        positions = np.arange(len(batch))
        is_split_start = np.r_[
            (files[0], splits[0]) != current_split,
            (files[1:] != files[:-1]) | (splits[1:] != splits[:-1]),
        ]
        line_numbers = (
            positions
            + 1
            - np.maximum.accumulate(
                np.where(is_split_start, positions, -last_line_number)
            )
        )
        current_split = (files[-1], splits[-1])
        last_line_number = line_numbers[-1]
        yield batch.append_column("in_split", pa.array(line_numbers))


def _get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark never splits a file."""
    return min(
        _get_config_bytes(spark, name)
        for name in ("maxPartitionBytes", "openCostInBytes")
    )


def _get_config_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.search(
        "([0-9]+)([kmgtp]?)", spark.conf.get(f"spark.sql.files.{name}").lower()
    ).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI, preserving plus signs. Most names escape only spaces, which take a cheaper fast path."""
    spaces_decoded = F.replace(uri, F.lit("%20"), F.lit(" "))
    return F.when(
        spaces_decoded.contains("%"),
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))),
    ).otherwise(spaces_decoded)
