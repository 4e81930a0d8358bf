"""Tests for the ordering, quantile and join operators that spread skewed keys across tasks."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.operators import joins
from tamiz.operators.ordering import (
    top_n_per_group,
    with_row_numbers,
    with_running_totals,
)
from tamiz.operators.quantiles import quantiles
from tests.support import assert_rows, configured, final_plan, create_df

group_keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])


@pytest.mark.parametrize("aggregate", ["sum", "max"])
@given(
    drawn=st.lists(
        st.tuples(group_keys, st.none() | st.integers(-9, 9)), min_size=20, max_size=60
    )
)
def test_running_totals_match_python_reference(spark, as_if_large, aggregate, drawn):
    rows = [(group, position, value) for position, (group, value) in enumerate(drawn)]

    def aggregate_before(group, end):
        values = [
            v
            for g, position, v in rows
            if g == group and position < end and v is not None
        ]
        return sum(values) if aggregate == "sum" else max(values, default=None)

    result_df = with_running_totals(
        create_df(spark, "g string, at int, v bigint", *rows),
        ["v"],
        ["at"],
        ["g"],
        aggregate,
    )
    assert_rows(
        result_df,
        [
            (g, pos, v, aggregate_before(g, pos), aggregate_before(g, len(rows)))
            for g, pos, v in rows
        ],
    )


def test_row_numbers_are_consecutive_and_avoid_single_partition(spark, as_if_large):
    numbered_df = with_row_numbers(
        spark.range(5000).selectExpr("id * 7 % 5000 * 3 AS x"), ["x"], "n"
    )
    assert "SinglePartition" not in final_plan(numbered_df)
    assert_rows(numbered_df, [(3 * index, index + 1) for index in range(5000)])


def test_row_numbers_handle_empty_input(spark):
    assert with_row_numbers(create_df(spark, "x int"), ["x"], "n").count() == 0


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), 1, ["id DESC"], ["g"]
    )
    assert "1, Partial" in final_plan(top_df)
    assert_rows(top_df, [(0, 98, 1), (1, 99, 1)])


@given(
    st.lists(
        st.tuples(group_keys, st.integers(0, 5).map(float) | st.floats(-1e6, 1e6)),
        min_size=1,
        max_size=80,
    )
)
def test_exact_quantiles_match_numpy(spark, as_if_large, rows):
    probabilities = {"least": 0, "tenth": 0.1, "median": 0.5, "greatest": 1}
    expected = [
        (
            group,
            *np.quantile(
                [x for g, x in rows if g == group], list(probabilities.values())
            ).tolist(),
        )
        for group in {g for g, _ in rows}
    ]
    assert_rows(
        quantiles(
            create_df(spark, "g string, x double", *rows), "x", probabilities, ["g"]
        ),
        expected,
        abs_tol=1e-9,
    )


def test_null_safe_join_is_opt_in(spark):
    left_df = create_df(spark, "k int", 1, None)
    right_df = create_df(spark, "k bigint, v string", (1, "one"), (None, "none"))
    assert_rows(
        joins.skew_aware_join(left_df, right_df, ["k"]), [(1, "one"), (None, None)]
    )
    assert_rows(
        joins.skew_aware_join(left_df, right_df, ["k"], nulls_match=True),
        [(1, "one"), (None, "none")],
    )
    assert_rows(joins.skew_aware_join(left_df, right_df, ["k"], "left_anti"), [(None,)])


def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, as_if_large):
    skewed_df = spark.range(0, 300_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("k").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB",
    }
    with configured(spark, skew_conf):
        summary_df = joins.skew_aware_join(skewed_df, counts_df, ["k"]).selectExpr(
            "max(payload)", "sum(count)"
        )
        assert "skew=true" in final_plan(summary_df)


def test_lookup_is_broadcast_only_below_size_threshold(spark, as_if_large, monkeypatch):
    df = spark.range(10).toDF("k")
    lookup_df = spark.range(5).selectExpr("id AS k", "repeat('x', 100) AS v")
    broadcast_join_df = joins.lookup(df, lookup_df, ["k"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    shuffle_join_df = joins.lookup(df, lookup_df, ["k"])
    assert "BroadcastHashJoin" in final_plan(broadcast_join_df)
    assert "Broadcast" not in final_plan(shuffle_join_df)
    assert_rows(shuffle_join_df, broadcast_join_df.collect())
