"""Iterative sigma clipping."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, num_sigmas: float, max_passes: int
) -> DataFrame:
    """Return the outlier rows, each with the pass that clipped it (``round_no``) and that pass's bounds.

    Each pass clips values more than ``num_sigmas`` standard deviations from the mean of the remaining values. These
    always form an interval, so a pass is a single aggregation over the same input that yields two bounds per group.
    Groups must be a small, fixed set of names because their bounds are embedded in the query plan. ``df`` should be
    materialized.
    """
    bounds: dict[str, list[tuple[float, float]]] = {}
    active_df = df
    for _ in range(max_passes):
        stats_df = active_df.groupBy(group_col).agg(
            F.avg(value_col),
            F.stddev_pop(value_col),
            F.min(value_col),
            F.max(value_col),
        )
        clipped_groups = []
        for group, mean, stddev, min_value, max_value in stats_df.collect():
            lower = mean - num_sigmas * stddev
            upper = mean + num_sigmas * stddev
            if (
                min_value < max_value
                and math.isfinite(stddev)
                and (min_value < lower or max_value > upper)
            ):
                bounds.setdefault(group, []).append((lower, upper))
                clipped_groups.append(group)
        if not clipped_groups:
            break
        inlier_bounds = {
            group: [
                (
                    max(low for low, _ in bounds[group]),
                    min(high for _, high in bounds[group]),
                )
            ]
            for group in clipped_groups
        }
        interval = _get_group_intervals(inlier_bounds, group_col)[0]
        active_df = df.filter(
            F.col(value_col).between(interval["lower_bound"], interval["upper_bound"])
        )
    violated_intervals = F.filter(
        _get_group_intervals(bounds, group_col),
        lambda x: ~F.col(value_col).between(x["lower_bound"], x["upper_bound"]),
    )
    return df.select("*", F.inline(F.slice(violated_intervals, 1, 1)))


def _get_group_intervals(
    bounds: dict[str, list[tuple[float, float]]], group_col: str
) -> Column:
    """Return an array column of the numbered intervals for each row's group."""
    intervals_by_group = {
        group: [
            {"round_no": round_no, "lower_bound": low, "upper_bound": high}
            for round_no, (low, high) in enumerate(pairs, 1)
        ]
        for group, pairs in bounds.items()
    }
    schema = "map<string, array<struct<round_no: int, lower_bound: double, upper_bound: double>>>"
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(intervals_by_group)), schema), group_col
    )
