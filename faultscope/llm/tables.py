"""Readers for corpus tables stored at ``<data_dir>/<table>.parquet``, and holdout folds for their labels."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.sources.tables import table_path

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"

# The columns that each table must have.
_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


@dataclass(frozen=True)
class Fold:
    """A fold held out from training: the documents where ``crc32(doc_id) % divisor == remainder``."""

    divisor: int
    remainder: int

    def holds_out(self) -> Column:
        """Return a predicate for whether a row's ``doc_id`` is in this fold. Null ids belong to no fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.divisor).eqNullSafe(
            self.remainder
        )


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *, all_columns: bool = False
) -> DataFrame:
    """Read a table's required columns, or every column if ``all_columns`` is set."""
    df = spark.read.parquet(table_path(data_dir, table))
    required_df = df.select(*_REQUIRED_COLUMNS[table])
    return df if all_columns else required_df


def read_labels(
    spark: SparkSession, data_dir: str, column: str, without: Fold | None = None
) -> DataFrame:
    """Read ``doc_id`` and one label column aliased to ``label``, excluding nulls and the holdout fold ``without``."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", F.col(column).alias("label"))
        .dropna()
    )
    return labels.filter(~without.holds_out()) if without else labels


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_ENV_VAR], filename)
