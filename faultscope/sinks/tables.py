"""Parquet tables that are overwritten on rerun, either in full or by report partition."""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from faultscope.session import get_shuffle_partitions
from faultscope.sinks.folders import (
    SUCCESS_MARKER_OPTIONS,
    list_child_names,
    claim_output_path,
    materialize,
)

_log = logging.getLogger(__name__)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    spark = df.sparkSession
    _build_writer(df, partition_by, "static").parquet(claim_output_path(spark, path))
    _log.info("Wrote the table %s", path)
    return spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())


def replace_partitions(df: DataFrame, partitions: DataFrame, path: str) -> DataFrame:
    """Overwrite the given partitions with ``df`` and return the full table.

    The columns of ``partitions`` are the table's partition columns. Dynamic overwrite only replaces partitions
    that receive rows, so existing partitions that are now empty are overwritten with a zero-row file.
    """
    spark, keys = df.sparkSession, partitions.columns
    is_rerun = bool(list_child_names(spark, claim_output_path(spark, path)))
    if is_rerun:
        df = materialize(df)
    encoded_df = df.withColumns(
        {
            key: _encode_partition_value(F.col(key))
            for key in _get_string_columns(partitions.schema)
        }
    )
    # Each partition holds one report and is written as a single file.
    _build_writer(
        encoded_df.repartition(get_shuffle_partitions(spark), *keys), keys, "dynamic"
    ).parquet(path)
    if is_rerun:
        existing_df = _read_with_decoded_keys(
            spark, path, df.schema, partitions.schema
        ).select(*keys, "_metadata.file_path")
        stale_df = existing_df.join(
            partitions.subtract(df.select(*keys)), keys, "left_semi"
        )
        for (folder,) in (
            stale_df.select(F.regexp_replace("file_path", "/[^/]*$", ""))
            .distinct()
            .collect()
        ):
            df.drop(*keys).limit(0).write.mode("overwrite").parquet(unquote(folder))
    _log.info("Replaced partitions of the table %s", path)
    return _read_with_decoded_keys(spark, path, df.schema, partitions.schema).select(
        *df.columns
    )


def read_partitions(spark: SparkSession, path: str, partition_schema: str) -> DataFrame:
    """Read a table written by ``replace_partitions``.

    ``partition_schema``, such as ``date_end date, subscription_id string``, prevents partition type
    inference, which would parse the IDs ``007`` and ``7`` as the same number.
    """
    key_schema = StructType.fromDDL(partition_schema)
    data_schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    return _read_with_decoded_keys(
        spark, path, StructType(data_schema.fields + key_schema.fields), key_schema
    )


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, **SUCCESS_MARKER_OPTIONS
    )
    return writer.partitionBy(*partition_by)


def _get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == StringType()]


def _encode_partition_value(value: Column) -> Column:
    """URL-encode a value if needed. A JVM without a UTF-8 locale (e.g. under cron) requires ASCII folder names."""
    return F.when(value.rlike(r"%|\P{ASCII}"), F.url_encode(value)).otherwise(value)


def _decode_partition_value(value: Column) -> Column:
    """Decode a value, mapping null to an empty string. Folder names conflate the two, and keys are never null."""
    return F.when(value.contains("%"), F.url_decode(value)).otherwise(
        F.coalesce(value, F.lit(""))
    )


def _read_with_decoded_keys(
    spark: SparkSession, path: str, schema: StructType, key_schema: StructType
) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.withColumns(
        {
            key: _decode_partition_value(F.col(key))
            for key in _get_string_columns(key_schema)
        }
    )
