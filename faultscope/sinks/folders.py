"""File system utilities for storage shared by all executors."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# By default, Parquet buffers at least 100 rows between row group size checks.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark uses to read it, so that tasks resolve the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker. Completed writes with ``SUCCESS_MARKER_OPTIONS`` always do."""
    return is_file(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as job output, raising ``FileExistsError`` if it already exists without a marker.

    Reruns overwrite their output path, so this check prevents them from overwriting unrelated data.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, marker_path = _resolve_hadoop_path(spark, f"{parent}{separator}_{name}.output")
    if not file_system.exists(marker_path):
        if file_system.exists(hadoop_path):
            raise FileExistsError(
                f"{path} holds something that no job here wrote, so it won't be replaced"
            )
        file_system.createNewFile(marker_path)
    return path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate results.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='faultscope-')}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/faultscope-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the root folder for a job's tables: ``output_dir`` if given, otherwise a new scratch folder."""
    return str(output_dir).rstrip("/") if output_dir else create_scratch_folder(spark)


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics for choosing between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
