"""Tests that storing a large outcome model's weights in a table does not change training results."""

import pytest
from pyspark.sql import functions as F
from rankflow.operators.metrics import roc_auc
from tests.support import collect_sorted_rows


def test_preaggregated_scores_give_exact_auc_with_lower_shuffle_volume(spark, traffic):
    columns = (
        "int(id % 3 = 0) AS clicked",
        "sin(id % 7001) AS score",
        "int(id % 4 + 1) AS count",
    )
    counts_df = spark.range(10_000).selectExpr(*columns)
    results = []
    exploded_df = counts_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "count"))
    )
    baseline_metrics = traffic(
        lambda: results.append(collect_sorted_rows(roc_auc(exploded_df)))
    )
    binned_metrics = traffic(
        lambda: results.append(
            collect_sorted_rows(roc_auc(counts_df, band=F.floor(F.col("score") * 5)))
        )
    )
    assert (
        results[0] == results[1]
        and binned_metrics["shuffled"] < baseline_metrics["shuffled"] / 2
    )
