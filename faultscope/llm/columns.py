"""Helpers for deriving columns from document text, regardless of the other columns in the schema."""

import json
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.texts import BATCH_BYTES, CHUNK_BYTES, iter_text_chunks

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the text's 16-byte MD5 digest, used as a join key to avoid shuffling the full text."""
    return F.unhex(F.md5(sanitized_text()))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Embed a fixed-size list or dict as a single literal. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def materialize_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may inline a regular column's expression at every reference. Inside a lambda, that would
    re-split the text for every word. Generator output is never inlined.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )


def add_derived_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], names: Sequence[str]
) -> DataFrame:
    """Add the columns in ``names`` to ``docs``, replacing existing columns with the same names.

    ``transform`` computes them from a non-null ``text`` column and must preserve its input columns. The original
    columns are given temporary aliases so they don't collide with the ones it adds.
    """
    aliases = [f"held_{i}" for i in range(len(docs.columns))]
    derived_df = transform(docs.select("*", sanitized_text()).toDF(*aliases, "text"))
    restored = [
        F.col(alias).alias(name)
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in names
    ]
    return derived_df.select(*restored, *names)


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default is suited to small rows. Each task holds several copies of a batch, all off-heap.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    *,
    slab_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of about ``slab_bytes``. Texts are never split."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(chunk) for _, chunk in iter_text_chunks(batch, slab_bytes))
        # The Python worker is reused by other stages and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, data_type).asNondeterministic()(
        sanitized_text()
    )
