"""Detect benchmark contamination in training text, using spaced seeds to tolerate word substitutions.

A seed is the hash of the words at a mask's ``#`` positions; ``-`` positions are ignored. The masks guarantee that
every overlap contains a matching seed, wherever its substitutions fall (Kucherov, Noé and Roytberg, "Multiseed lossless
filtration", 2005). Both sides are joined on seed, and each candidate match is then verified word by word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.columns import (
    add_derived_columns,
    materialize_columns,
    limit_arrow_batch_size,
    text_digest,
    sanitized_text,
)
from faultscope.llm.texts import (
    to_list_array,
    hash_words,
    lengths_to_offsets,
    splitmix64,
    iter_text_chunks,
)
from faultscope.operators.joins import broadcast_if_small, skew_join
from faultscope.sinks.folders import materialize

CONTAMINATION_COLUMNS = ("contaminated", "n_leaked_words", "item_ids", "spans")

# Texts are split into tiles of this many words plus an overlap margin, so row size is independent of text length.
_TILE_WORDS = 64
_TILE_SCHEMA = "digest binary, tile long, start long, n_words long, words array<long>, seed array<long>, at array<long>"
_BLOOM_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 18, 36)

SeedFilter = Callable[[np.ndarray], np.ndarray]


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: ``words`` consecutive words matching an item with at most ``substitutions`` mismatches."""

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-###", "##--###-##", "###-#--#-##")

    def __post_init__(self) -> None:
        seeds = [
            {start + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.words - len(mask) + 1)
        ]
        for substituted in combinations(range(self.words), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {substituted}"
                )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add or overwrite ``CONTAMINATION_COLUMNS`` on each row. ``benchmark`` must have ``item_id`` and ``text``.

    ``spans`` holds the word ranges covered by overlaps (zero-based, ``end`` exclusive), and ``item_ids`` lists the
    matching benchmark items. Case and punctuation are ignored. An item shorter than the overlap length must match
    exactly and in full, and an item shorter than every mask is ignored as too short to indicate contamination.

    Null and empty texts on either side never match, and texts are not truncated. Rows are keyed by text alone, so
    ids may be null or duplicated; an item with a null ``item_id`` still matches but isn't listed. An empty benchmark
    marks all rows as clean, and empty input produces empty output.
    """
    contaminated_df = _find_contaminated_texts(docs, benchmark, rule)

    def with_contamination_columns(df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            df.withColumn("digest", text_digest()), contaminated_df, "digest", "left"
        )
        defaults = {
            "contaminated": F.lit(False),
            "n_leaked_words": F.lit(0),
            "item_ids": F.array(),
            "spans": F.array(),
        }
        return joined_df.withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )

    return add_derived_columns(docs, with_contamination_columns, CONTAMINATION_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, preserving the input schema."""
    digests_df = broadcast_if_small(
        _find_contaminated_texts(docs, benchmark, rule).select("digest")
    )
    return add_derived_columns(
        docs,
        lambda df: df.join(digests_df, text_digest() == F.col("digest"), "left_anti"),
        (),
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``digest`` and ``CONTAMINATION_COLUMNS`` for each contaminated text. Duplicates are compared once."""
    item_tiles = _build_tiles(benchmark, rule, lambda seeds: np.arange(len(seeds)))
    doc_tiles = _build_tiles(
        docs, rule, _build_seed_bloom_filter(_explode_seeds(item_tiles))
    )
    item_aliases = {
        name: f"item_{name}"
        for name in ("digest", "tile", "start", "n_words", "words", "at")
    }

    seed_matches = skew_join(
        _explode_seeds(doc_tiles),
        _explode_seeds(item_tiles).withColumnsRenamed(item_aliases),
        "seed",
    )
    aligned_df = seed_matches.selectExpr(
        "digest", "tile", "item_digest", "item_tile", "at - item_at AS shift"
    ).distinct()
    aligned_df = skew_join(aligned_df, doc_tiles.drop("seed", "at"), ["digest", "tile"])
    aligned_df = skew_join(
        aligned_df,
        item_tiles.drop("seed").withColumnsRenamed(item_aliases),
        ["item_digest", "item_tile"],
    )

    items = benchmark.select(text_digest().alias("item_digest"), "item_id").distinct()
    contaminated_df = (
        skew_join(_find_overlapping_words(aligned_df, rule), items, "item_digest")
        .select("digest", "item_id", F.explode("covered").alias("word"))
        .groupBy("digest")
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(f"{name}s")
                for name in ("word", "item_id")
            )
        )
    )
    n_leaked_words = F.size("words").cast("long")
    result_cols = {
        "contaminated": F.lit(True),
        "n_leaked_words": n_leaked_words,
        "spans": _merge_into_spans("words"),
    }
    return materialize(contaminated_df.withColumns(result_cols).drop("words"))


def _explode_seeds(tiles: DataFrame) -> DataFrame:
    return tiles.select("digest", "tile", F.inline(F.arrays_zip("seed", "at")))


def _build_seed_bloom_filter(seeds: DataFrame) -> SeedFilter:
    """Build a Bloom filter of at most 16 MiB that prunes nearly all training seeds before the join.

    The false positive rate rises for benchmarks with millions of words, which affects runtime but not results.
    """
    n_bits = min(
        1 << (_BLOOM_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_cells = (
        seeds.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitset = seeds.sparkSession.sparkContext.broadcast(bitset)

    def filter_seeds(candidates: np.ndarray) -> np.ndarray:
        indices = np.arange(len(candidates))
        for shift in _PROBE_SHIFTS:
            bits = (candidates[indices] >> shift) & (n_bits - 1)
            indices = indices[
                (broadcast_bitset.value[bits >> 6] >> (bits & 63)) & 1 == 1
            ]
        return indices

    return filter_seeds


def _build_tiles(
    texts: DataFrame, rule: OverlapRule, seed_filter: SeedFilter
) -> DataFrame:
    """Return each distinct text's tiles with seeds that pass the filter, listing each ``seed`` and position ``at``."""

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, chunk in iter_text_chunks(batch["text"]):
                yield _build_tile_batch(
                    batch["digest"][row_offset:], chunk, rule, seed_filter
                )

    limit_arrow_batch_size(texts)
    keyed_df = texts.select(
        text_digest().alias("digest"), sanitized_text().alias("text")
    )
    return materialize(
        keyed_df.mapInArrow(tile_batches, _TILE_SCHEMA).dropDuplicates(
            ["digest", "tile"]
        )
    )


def _extract_candidate_seeds(
    words: np.ndarray, offsets: np.ndarray, mask: str, seed_filter: SeedFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds for ``mask`` that pass the filter and cross no text boundary, with their start positions."""
    n_windows = max(len(words) - len(mask) + 1, 0)
    multipliers = splitmix64(np.arange(1, len(mask) + 1, dtype=np.uint64)) | 1
    seeds = sum(
        words[pos : pos + n_windows] * multipliers[pos]
        for pos in _get_mask_positions(mask)
    ).view(np.int64)
    starts = seed_filter(seeds)
    starts = starts[
        starts + len(mask) <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    return seeds[starts], starts


def _build_tile_batch(
    digests: pa.Array, texts: pa.Array, rule: OverlapRule, seed_filter: SeedFilter
) -> pa.RecordBatch:
    words, offsets = hash_words(texts)
    seeds, starts = np.hstack(
        [
            _extract_candidate_seeds(words, offsets, mask, seed_filter)
            for mask in rule.masks
        ]
    )
    sort_order = np.argsort(starts, kind="stable")
    seeds = seeds[sort_order]
    starts = starts[sort_order]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    positions = starts - offsets[text_indices]

    first_seed_indices = np.flatnonzero(
        np.diff(starts - positions % _TILE_WORDS, prepend=-1)
    )
    text_indices = text_indices[first_seed_indices]
    tile_ids = positions[first_seed_indices] // _TILE_WORDS
    n_words = np.diff(offsets)[text_indices]
    tile_starts = np.maximum(tile_ids * _TILE_WORDS - rule.words, 0)
    lengths = (
        np.minimum((tile_ids + 1) * _TILE_WORDS + rule.words, n_words) - tile_starts
    )
    tile_offsets = lengths_to_offsets(lengths)
    word_indices = np.arange(tile_offsets[-1]) + np.repeat(
        offsets[text_indices] + tile_starts - tile_offsets[:-1], lengths
    )
    seed_offsets = np.append(first_seed_indices, len(seeds))
    return pa.record_batch(
        {
            "digest": digests.take(text_indices),
            "tile": tile_ids,
            "start": tile_starts,
            "n_words": n_words,
            "words": to_list_array(words.view(np.int64)[word_indices], tile_offsets),
            "seed": to_list_array(seeds, seed_offsets),
            "at": to_list_array(positions, seed_offsets),
        }
    )


def _find_overlapping_words(aligned_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare document and item tiles offset by ``shift`` words, and list the document's overlapping word positions."""
    df = materialize_columns(
        aligned_df,
        low=F.expr("greatest(start, item_start + shift)"),
        high=F.expr(
            "least(start + size(words), item_start + shift + size(item_words))"
        ),
        width=F.least("item_n_words", F.lit(rule.words)).cast("int"),
        allowed=F.when(
            F.col("item_n_words") >= rule.words, rule.substitutions
        ).otherwise(0),
    )
    mismatches = F.expr(
        "zip_with(slice(words, int(low - start + 1), int(high - low)),"
        " slice(item_words, int(low - shift - item_start + 1), int(high - low)), (mine, its) -> mine != its)"
    )
    covered_positions = F.expr(
        "array_distinct(flatten(transform(differs, (_, n) ->"
        " IF(n + width <= size(differs) AND size(array_remove(slice(differs, n + 1, width), false)) <= allowed,"
        " sequence(low + n, low + n + width - 1), array()))))"
    )
    return materialize_columns(
        materialize_columns(df, differs=mismatches), covered=covered_positions
    ).select("digest", "item_digest", "covered")


def _merge_into_spans(col_name: str) -> Column:
    """Merge consecutive values in a sorted array into ``start``/``end`` ranges, with ``end`` exclusive."""
    run_starts = F.filter(
        col_name, lambda value, i: ~F.get(col_name, i - 1).eqNullSafe(value - 1)
    )
    run_ends = F.filter(
        col_name, lambda value, i: ~F.get(col_name, i + 1).eqNullSafe(value + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
