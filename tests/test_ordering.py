import random

import pytest
from pyspark.sql import functions as F

from tests.building import assert_rows_equal, make_df
from tillstar.operators.dimensions import expand_segments
from tillstar.operators.ordering import assign_keys, running_totals
from tillstar.sources.tables import SEGMENT_SIZES

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_running_totals_across_blocks_with_ties_and_nulls(spark):
    random_choice = random.Random(1).choice
    teams = ["a", "a", "a", "b", None]
    rows = [
        (random_choice(teams), random_choice(range(40)), random_choice([-2, 5, None]))
        for _ in range(400)
    ]
    totals_df = running_totals(
        make_df(spark, "team string, score int, value int", rows),
        order_by=[F.desc("score")],
        measures={"value": F.col("value")},
        group_by=["team"],
    )

    def sum_above_score(team, threshold):
        return sum(
            value or 0
            for row_team, score, value in rows
            if row_team == team and score > threshold
        )

    assert_rows_equal(
        totals_df,
        [
            (*row, sum_above_score(row[0], row[1]), sum_above_score(row[0], -1))
            for row in rows
        ],
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_keys_are_consecutive_regardless_of_partitioning(spark, partitions):
    ids = [n**5 for n in range(-100, 100)]
    df = make_df(spark, "id bigint", [(n,) for n in reversed(ids)]).repartition(
        partitions
    )
    assert_rows_equal(
        assign_keys(df, "key", ["id"], start=5), list(enumerate(ids, start=5))
    )


def test_segments_get_consecutive_ranges_across_chunks(spark):
    batches = [
        (7, "Online", 20),
        (1, "Retail", 21),
        (3, None, 1),
        (4, "x", 0),
        (5, "x", None),
    ]
    members = [(1, "Retail")] * 21 + [(3, None)] + [(7, "Online")] * 20
    expanded_df = expand_segments(make_df(spark, SEGMENT_SIZES, batches), chunk_size=7)
    assert_rows_equal(
        expanded_df, [(key, *member) for key, member in enumerate(members, start=1)]
    )
