"""Overlap statistics for key sets. Each set is a single-column DataFrame; nulls and duplicates are ignored."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.operators.joins import union_with_tag

# Sketches keep 2 ** 15 hashes: they are exact up to that size and have about 0.55% standard error above.
SKETCH_BITS = 15


def _build_membership_masks(*key_sets: DataFrame) -> DataFrame:
    """Return one row per distinct key, with bit ``i`` of ``mask`` set if the key is in set ``i``."""
    tagged_df = union_with_tag(
        {
            1 << index: keys_df.toDF("key").dropna()
            for index, keys_df in enumerate(key_sets)
        },
        "bit",
    )
    return tagged_df.groupBy("key").agg(F.bit_or("bit").alias("mask"))


def train_test_overlap(
    train_df: DataFrame, test_df: DataFrame, entity: str
) -> DataFrame:
    """Return one row of counts: ``train_<entity>``, ``test_<entity>``, ``train_only``, ``test_only``, ``in_both``."""
    masks = {
        f"train_{entity}": [1, 3],
        f"test_{entity}": [2, 3],
        "train_only": [1],
        "test_only": [2],
        "in_both": [3],
    }
    counts = {
        name: F.count_if(F.col("mask").isin(values)) for name, values in masks.items()
    }
    return _build_membership_masks(train_df, test_df).agg(*alias_columns(**counts))


def overlap_regions(key_sets: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return one row per Venn diagram region, including empty ones, with a membership flag per set and a key count."""
    regions = []
    for membership in product((False, True), repeat=len(key_sets)):
        mask = sum(flag << index for index, flag in enumerate(membership))
        if mask:
            flags = [
                F.lit(flag).alias(name) for name, flag in zip(key_sets, membership)
            ]
            regions.append(
                F.struct(*flags, F.count_if(F.col("mask") == mask).alias(count_col))
            )
    return _build_membership_masks(*key_sets.values()).select(
        F.inline(F.array(*regions))
    )


def build_theta_sketches(df: DataFrame) -> DataFrame:
    """Build a mergeable Theta ``sketch`` of ``value`` per ``entity`` and ``subset``, ignoring null values."""
    sketch = F.theta_sketch_agg(F.xxhash64("value"), SKETCH_BITS).alias("sketch")
    return df.dropna(subset="value").groupBy("entity", "subset").agg(sketch)


def estimate_overlap(sketches_df: DataFrame) -> DataFrame:
    """Estimate the cardinality of each entity's ``train`` and ``test`` sets, their union and their intersection.

    Multiple sketches for the same entity and subset, such as one per day, are merged first.
    """
    train_sketch, test_sketch = (
        F.theta_union_agg(
            F.when(F.col("subset") == subset, F.col("sketch")), SKETCH_BITS
        )
        for subset in ("train", "test")
    )
    train_size = F.theta_sketch_estimate(train_sketch)
    test_size = F.theta_sketch_estimate(test_sketch)
    estimates = alias_columns(
        train_estimate=train_size,
        test_estimate=test_size,
        union_estimate=F.theta_sketch_estimate(
            F.theta_union(train_sketch, test_sketch, SKETCH_BITS)
        ),
        both_estimate=F.least(
            F.theta_sketch_estimate(F.theta_intersection(train_sketch, test_sketch)),
            train_size,
            test_size,
        ),
    )
    return sketches_df.groupBy("entity").agg(*estimates)
