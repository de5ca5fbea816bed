"""Read and write the landing folder, which holds one JSON array file per batch and page.

Two layouts are supported and can coexist:

* ``batch_day=<day>/batch_id=<id>/page=<page>/``, written by this module. Each folder holds a run of consecutive
  pages, usually a whole batch, and is named after the first page. Spark numbers its files from 0.
* Files named ``*yyyyMMdd_HHmmss.json`` or ``*yyyyMMdd_HHmmss_p<page>.json``, at any depth.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, expr

from quotemill.functions.times import batch_day
from quotemill.session import (
    read_with_settings,
    run_concurrently,
    get_shuffle_partitions,
)
from quotemill.sources.files import HIVE_DEFAULT_PARTITION, Folder, partition_name
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import BATCH_PARTITION_COLUMNS, empty_table

PAGE_KEY = ["batch_id", "page"]
LANDED_FILE_SCHEMA = {
    "file_name": "string",
    "batch_id": "string",
    "page": "int",
    "body": "string",
}

# Larger batches are split across multiple tasks and folders.
PAGES_PER_FOLDER = 1000

_FILE_NAMES_DIR = "_names"
_RUN_PARTITION_COLUMNS = (*BATCH_PARTITION_COLUMNS, "page")


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many small files into each task.

    By default, Spark lists each path in a separate task and adds a 4 MB open cost per file.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }


def _partition_value_expr(key: str) -> str:
    """Build SQL to extract a ``key=value`` partition value from a file path, undoing URL and partition escaping."""
    escaped_expr = f"regexp_extract(_metadata.file_path, '^.*/{key}=([^/]*)/', 1)"
    decoded_expr = (
        f"nullif(try_url_decode(url_decode(replace({escaped_expr}, '+', '%252B'))), '')"
    )
    return f"regexp_replace({decoded_expr}, '^{HIVE_DEFAULT_PARTITION}$', '')"


# The logical name of a file in a run. A duplicate page starts a new run with a suffixed name.
_RUN_FILE_NAME_EXPR = (
    r"batch_id || '_p' || page || regexp_extract(run, r'\..*', 0) || '.json'"
)


def _describe(files: DataFrame, body_expr: str) -> DataFrame:
    batch_id_expr = r"regexp_substr(_metadata.file_name, r'\d{8}_\d{6}')"
    page_expr = (
        r"try_cast(regexp_extract(_metadata.file_name, r'_p(\d+)\.json', 1) as int)"
    )
    file_index_expr = r"coalesce(try_cast(regexp_extract(_metadata.file_name, r'^part-.*\.c(\d+)\.txt$', 1) as int), 0)"
    parsed_df = files.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) as own_name",
        f"coalesce({_partition_value_expr('batch_id')}, {batch_id_expr}, _metadata.file_name) as batch_id",
        f"{_partition_value_expr('page')} as run",
        f"coalesce(try_cast(substring_index(run, '.', 1) as int) + {file_index_expr}, {page_expr}, 1) as page",
        f"{body_expr} as body",
    )
    return parsed_df.selectExpr(
        f"coalesce({_RUN_FILE_NAME_EXPR}, own_name) as file_name", *PAGE_KEY, "body"
    )


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    def read_files(session: SparkSession) -> DataFrame:
        return session.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
            "_metadata", "content"
        )

    return read_with_settings(spark, _small_file_settings(spark), read_files)


def _list_input_files(files: DataFrame) -> DataFrame:
    """Return a scan's input file paths in a ``value`` column, without moving them out of the JVM."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark)


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per file, with the columns of ``LANDED_FILE_SCHEMA``. Files are opened only if ``body`` is used.

    Spark lists zero-byte files but does not scan them, so they are recovered by anti-joining the listing to the scan.
    """
    files = _scan(spark, [landing_dir])
    scanned_paths = files.selectExpr(
        "regexp_replace(_metadata.file_path, ':/+', ':') as scanned"
    )
    unscanned_paths = _list_input_files(files).join(
        scanned_paths, expr("regexp_replace(value, ':/+', ':') = scanned"), "anti"
    )
    metadata_expr = "struct(value as file_path, substring_index(value, '/', -1) as file_name) as _metadata"
    empty_files = unscanned_paths.selectExpr(metadata_expr)
    return _describe(files, "string(content)").union(_describe(empty_files, "''"))


def read_landed_days(
    spark: SparkSession, landing_dir: str, days: Sequence[str]
) -> DataFrame:
    """Read the files written by ``write_landing`` for ``days``, without listing other partitions."""
    paths = Folder(spark, landing_dir).partition_paths("batch_day", days)
    return (
        _describe(_scan(spark, paths), "string(content)")
        if paths
        else empty_table(spark, LANDED_FILE_SCHEMA)
    )


def watch_landing(
    spark: SparkSession,
    landing_dir: str,
    files_per_trigger: int,
    archive: str | None = None,
    max_age: str = "36500d",
) -> DataFrame:
    """Stream files from the landing folder, with the columns of ``LANDED_FILE_SCHEMA``.

    Long-running streams should set ``archive`` to a path outside the folder. Spark moves processed files
    there, so each trigger lists only new ones. Spark stops tracking, and ignores, files more than
    ``max_age`` older than the newest. The default effectively disables this, so late files are not dropped.
    """
    archive_options = (
        {"cleanSource": "archive", "sourceArchiveDir": archive} if archive else {}
    )

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.options(
            maxFilesPerTrigger=files_per_trigger, maxFileAge=max_age, **archive_options
        )
        return _describe(
            reader.text(landing_dir, wholetext=True, recursiveFileLookup=True), "value"
        )

    return read_with_settings(spark, _small_file_settings(spark), read_stream)


def get_batch_days(df: DataFrame) -> list[str]:
    """Return the distinct days on which the batches in ``df`` ran."""
    return [row[0] for row in df.select(batch_day("batch_id")).distinct().collect()]


def find_landed_files(pages: DataFrame, landing_dir: str) -> DataFrame:
    """Return the files already written by ``write_landing`` for the given pages."""
    spark = pages.sparkSession
    days = get_batch_days(pages) if Folder(spark, landing_dir).exists() else []
    return read_landed_days(spark, landing_dir, days).join(pages, PAGE_KEY, "semi")


def _partition_into_runs(pages: DataFrame) -> DataFrame:
    """Add a ``run`` column naming each page's output folder, and colocate each run in one partition."""
    blocks_df = pages.withColumn("block", expr(f"page div {PAGES_PER_FOLDER}"))
    over_clause = f"over (partition by batch_id, block order by page{', file_name' * ('file_name' in pages.columns)})"
    run_start_expr = f"""
        case page - lag(page) {over_clause}
            when 1 then null
            when 0 then page || '.' || row_number() {over_clause}
            else string(page)
        end"""
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(pages.sparkSession), "batch_id", "block"
    )
    return repartitioned_df.withColumn("run", expr(run_start_expr)).withColumn(
        "run", expr(f"last(run, true) {over_clause}")
    )


def _write_to_mounted_fs(files: DataFrame, landing: Folder) -> None:
    """Write each task's runs to a staging folder, then move them into place once all tasks have finished."""
    with Scratch(landing.spark, "pages", parent=f"{landing.path}/_drafts") as staging:
        staging_dir = staging.mounted_path()
        landing_dir = landing.mounted_path()
        write_id = uuid4().hex

        def write_partition(partition_id: int, rows: Iterable[Row]) -> Iterable[Path]:
            file_counts = Counter()
            for *partition_values, body in rows:
                run_dir = Path(
                    *map(partition_name, _RUN_PARTITION_COLUMNS, partition_values)
                )
                temp_file = Path(staging_dir, run_dir, f".{uuid4().hex}")
                temp_file.parent.mkdir(parents=True, exist_ok=True)
                temp_file.write_bytes((body or b"") + b"\n")
                temp_file.replace(
                    temp_file.with_name(
                        f"part-{partition_id:05}-{write_id}.c{file_counts[run_dir]:03}.txt"
                    )
                )
                file_counts[run_dir] += 1
            return list(file_counts)

        for run_dir in set(
            files.selectExpr(*_RUN_PARTITION_COLUMNS, "binary(body)")
            .rdd.mapPartitionsWithIndex(write_partition)
            .collect()
        ):
            source, target = Path(staging_dir, run_dir), Path(landing_dir, run_dir)
            if target.exists():
                for file in list(source.iterdir()):
                    file.rename(target / file.name)
            else:
                target.parent.mkdir(parents=True, exist_ok=True)
                source.rename(target)


def _write_files(files: DataFrame, landing: Folder) -> None:
    """Write one file per row, numbered in row order within each run's folder.

    On a mounted file system, Hadoop without its native library spawns two ``chmod`` processes per file,
    which takes far longer than writing the page. In that case, tasks write the files directly.
    """
    if landing.mounted_path() is None:
        writer = (
            files.write.partitionBy(*_RUN_PARTITION_COLUMNS)
            .option("maxRecordsPerFile", 1)
            .mode("append")
        )
        writer.text(landing.path, compression="none")
    else:
        _write_to_mounted_fs(files, landing)


def write_landing(pages: DataFrame, landing_dir: str) -> None:
    """Write each row's ``body`` to a new file for its batch and page, with a trailing newline.

    Rows that share a page must each have a ``file_name``. These names are stored in a sidecar table, so they
    can be arbitrary strings. Use ``with_original_file_names`` to look them up.
    """
    landing = Folder(pages.sparkSession, landing_dir)
    landing.create()
    runs = _partition_into_runs(pages)
    files = runs.select(
        batch_day("batch_id").alias("batch_day"), "batch_id", "run", "page", "body"
    )
    sorted_files = (
        files.sortWithinPartitions(*BATCH_PARTITION_COLUMNS, "run", "page")
        .drop("page")
        .withColumnRenamed("run", "page")
    )
    write_actions = [lambda: _write_files(sorted_files, landing)]
    if "file_name" in pages.columns:
        name_lookup = runs.selectExpr(
            f"{_RUN_FILE_NAME_EXPR} as file_name", "file_name as given_name"
        )
        write_actions.append(
            lambda: name_lookup.write.mode("append").parquet(
                f"{landing_dir}/{_FILE_NAMES_DIR}/table"
            )
        )
    run_concurrently(pages.sparkSession, *write_actions)


def with_original_file_names(df: DataFrame, landing_dir: str) -> DataFrame:
    """Replace ``file_name`` with the original name passed to ``write_landing``, if there was one."""
    spark = df.sparkSession
    if not Folder(spark, landing_dir).has(_FILE_NAMES_DIR):
        return df
    name_lookup = spark.read.schema("file_name string, given_name string").parquet(
        f"{landing_dir}/{_FILE_NAMES_DIR}/table"
    )
    joined_df = df.join(
        name_lookup.groupBy("file_name").agg(expr("min(given_name) as given_name")),
        "file_name",
        "left",
    )
    return joined_df.withColumn(
        "file_name", coalesce("given_name", "file_name")
    ).select(*df.columns)
