"""Approximate nearest-neighbour search over failing logs, without an all-pairs comparison.

A log's profile is the set of its error templates, and similarity is the Jaccard index of two profiles.
Of all profiles that contain a given subset, the smallest is the best match based on that subset alone.
Each profile therefore emits subsets as bucket keys and is paired only with the smallest profile in each
bucket, and those candidates are then compared exactly. The cost is linear in the number of distinct
profiles, however common a template is.

The subsets are MinHash bands of several lengths over the whole profile; more similar profiles are more
likely to share a band (Broder, "On the resemblance and containment of documents", 1997). Each individual
template is also a bucket key, so every profile that shares a template gets a match. Templates and sets
of templates are represented by 64-bit fingerprints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import mask_digits
from faultscope.functions.rules import RuleSet
from faultscope.operators.joins import skew_join
from faultscope.operators.triage import error_lines
from faultscope.sinks.folders import materialize

_NUM_MINHASHES = 64
# Number of bands per band length. Short bands find low-similarity matches; long ones distinguish close matches.
_BANDS = {2: 128, 3: 128, 4: 96, 6: 64, 10: 32, 16: 32}


def find_nearest_logs(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Find ``neighbour_path`` and its exact ``similarity`` for each file that shares an error template with another."""
    templates = materialize(
        error_lines(lines, rules)
        .select("file_path", F.xxhash64(mask_digits(F.col("line"))).alias("template"))
        .distinct()
    )
    file_profiles = templates.groupBy("file_path").agg(
        F.bit_xor("template").alias("profile"), F.count("*").alias("size")
    )
    min_max_paths = [
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
    ]
    profiles = materialize(file_profiles.groupBy("profile", "size").agg(*min_max_paths))
    representative_files = profiles.select(
        F.col("first_path").alias("file_path"), "profile", "size"
    )
    profile_templates = materialize(
        skew_join(templates, representative_files, "file_path").drop("file_path")
    )

    neighbour_paths = profiles.select(
        F.col("profile").alias("partner"), F.col("first_path").alias("partner_path")
    )
    neighbours = skew_join(
        _find_nearest_profiles(profile_templates), neighbour_paths, "partner"
    )
    profile_matches = profiles.drop("size").join(neighbours, "profile", "left")
    path = F.col("file_path")
    first_path = F.col("first_path")
    last_path = F.col("last_path")
    exact_match_path = F.when(path != first_path, first_path).when(
        path != last_path, last_path
    )
    return (
        skew_join(file_profiles, profile_matches, "profile")
        .select(
            path,
            F.coalesce(exact_match_path, "partner_path").alias("neighbour_path"),
            F.when(exact_match_path.isNotNull(), 1.0)
            .otherwise(F.col("similarity"))
            .alias("similarity"),
        )
        .filter(F.col("neighbour_path").isNotNull())
    )


def _fingerprint_subsets(profile_templates: DataFrame) -> DataFrame:
    """Return a ``subset`` fingerprint for each template and each distinct MinHash band of a profile."""

    def hash_bands(band_length: int, num_bands: int) -> Column:
        def hash_band(band: Column) -> Column:
            band_values = (
                F.col("picks")[
                    F.pmod(F.hash(band, F.lit(band_length), F.lit(n)), _NUM_MINHASHES)
                ]
                for n in range(band_length)
            )
            return F.xxhash64(F.sort_array(F.array_distinct(F.array(*band_values))))

        return F.transform(F.sequence(F.lit(1), F.lit(num_bands)), hash_band)

    minhashes = F.array(
        *(
            F.expr(f"min_by(template, xxhash64({seed}, template))")
            for seed in range(_NUM_MINHASHES)
        )
    )
    bands = F.array_distinct(
        F.concat(
            *(
                hash_bands(band_length, num_bands)
                for band_length, num_bands in _BANDS.items()
            )
        )
    )
    profile_bands = (
        profile_templates.groupBy("profile", "size")
        .agg(minhashes.alias("picks"))
        .select("profile", "size", F.explode(bands))
    )
    return profile_templates.select(
        "profile", "size", F.xxhash64("template").alias("subset")
    ).union(profile_bands)


def _find_nearest_profiles(profile_templates: DataFrame) -> DataFrame:
    """Return the most similar candidate, ``partner``, for each ``profile`` that has one."""
    profile_subsets = materialize(_fingerprint_subsets(profile_templates))
    smallest_profile = F.min(
        F.struct(F.col("size").alias("partner_size"), F.col("profile").alias("partner"))
    )
    smallest_per_subset = (
        profile_subsets.groupBy("subset")
        .agg(smallest_profile.alias("holder"))
        .select("subset", "holder.*")
    )
    candidate_pairs = (
        skew_join(profile_subsets, smallest_per_subset, "subset")
        .filter("profile != partner")
        .drop("subset")
        .distinct()
    )

    # ``partner`` is the smaller profile of each pair, so look up its templates in the larger one.
    candidate_templates = skew_join(
        candidate_pairs,
        profile_templates.select(F.col("profile").alias("partner"), "template"),
        "partner",
    )
    intersection_size = F.count("*")
    similarity = (
        intersection_size / (F.col("size") + F.col("partner_size") - intersection_size)
    ).alias("similarity")
    symmetric_pairs = F.array(
        F.struct("profile", "partner"),
        F.struct(F.col("partner").alias("profile"), F.col("profile").alias("partner")),
    )
    return (
        skew_join(
            candidate_templates, profile_templates.drop("size"), ["profile", "template"]
        )
        .groupBy(*candidate_pairs.columns)
        .agg(similarity)
        .select("similarity", F.inline(symmetric_pairs))
        .groupBy("profile")
        .agg(F.max(F.struct("similarity", "partner")).alias("best"))
        .select("profile", "best.*")
    )
