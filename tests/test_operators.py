"""Test the DataFrame operators against manually computed results."""

import random

import pytest
from pyspark.sql import functions as F

from panelspark.operators import ordering, quality, recency
from panelspark.operators.day_sets import build_day_bitmaps, explode_day_bitmaps
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import align_panels, join_lookup, union_by_name
from panelspark.operators.ordering import (
    number_rows,
    with_average_rank,
    tail,
    with_preceding_sum,
)
from panelspark.operators.panel import Panel
from panelspark.operators.reshape import pivot_wider
from panelspark.operators.steps import chain_steps, derive_columns
from panelspark.plans.state.custom_trend import custom_step_chain
from tests.support.tables import day, get_physical_plan, write_tables

PANEL = Panel(["place"])


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


@pytest.mark.parametrize(
    ("method", "options", "values", "expected"),
    [
        ("difference", {}, [3, 5, 4, None, 9], [None, 2, -1, None, None]),
        ("increment", {}, [3, 5, 4, None, 9], [3, 2, -1, None, 9]),
        (
            "moving_mean",
            {"rows": 3},
            [1, 2, 3, None, 5, 6, 7],
            [1, 1.5, 2, None, None, None, 6],
        ),
        (
            "moving_mean",
            {"rows": 3, "strict": True},
            [1, 2, 3, None, 5, 6, 7],
            [None, None, 2, None, None, None, 6],
        ),
        ("moving_sum", {"rows": 3, "strict": True}, [1, 2, 3, 4], [None, None, 6, 9]),
        ("growth", {"rows": 1}, [0, 0, 4, 6], [None, None, None, 0.5]),
        ("lead", {"rows": 2}, [1, 2, 3], [3, None, None]),
        ("latest", {}, [1, 2, None], [None, None, None]),
        ("fill_with_latest", {}, [1, None, 3, None], [1, 3, 3, 3]),
        ("maximum", {}, [5, None, 10], [10, 10, 10]),
        ("peak_date", {}, [5, 10, 10, None], [day(4)] * 4),
        ("peak_date", {}, [None, None], [None, None]),
    ],
)
def test_series_expressions_use_row_based_windows_per_entity(
    spark, method, options, values, expected
):
    """The input has reversed dates with growing gaps, plus a second place that must not affect the result."""
    entity_rows = [("here", day(n * n), value) for n, value in enumerate(values)]
    df = spark.createDataFrame(
        [("there", day(2), 99), *reversed(entity_rows)],
        "place string, date date, x long",
    )
    result_df = df.withColumn("y", getattr(PANEL, method)("x", **options)).where(
        "place = 'here'"
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == expected


def test_first_per_key_keeps_entire_first_row(spark):
    df = spark.createDataFrame(
        [("a", 2, 7), ("a", 1, None), (None, 4, 1), (None, 3, 2)],
        "k string, n int, v int",
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], "n")) == [
        ("a", 1, None),
        (None, 3, 2),
    ]
    assert collect_sorted_rows(first_per_key(df, ["k"], F.desc("n"))) == [
        ("a", 2, 7),
        (None, 4, 1),
    ]


def test_join_lookup_matches_null_keys_only_if_null_safe_and_suffixes_duplicate_columns(
    spark,
):
    facts_df = spark.createDataFrame(
        [(1, "one"), (2, "two"), (None, "none")], "k int, name string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "ONE"), (None, "NONE"), (3, "THREE")], "k int, name string"
    )

    joined_df = join_lookup(facts_df, lookup_df, "k")
    assert joined_df.columns == ["k", "name_x", "name_y"]
    assert collect_sorted_rows(joined_df) == [
        (1, "one", "ONE"),
        (2, "two", None),
        (None, "none", None),
    ]
    null_safe_df = join_lookup(facts_df, lookup_df, "k", "inner", null_safe=True)
    assert collect_sorted_rows(null_safe_df) == [
        (1, "one", "ONE"),
        (None, "none", "NONE"),
    ]
    with pytest.raises(ValueError, match="right"):
        join_lookup(facts_df, lookup_df, "k", "right")


def test_align_panels_supports_left_and_right_joins(spark):
    cases_df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20)], "place string, day int, cases int"
    )
    tests_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 3, 6)], "place string, day int, tests int"
    )
    join_keys = ["place", "day"]
    assert collect_sorted_rows(align_panels(cases_df, tests_df, on=join_keys)) == [
        ("a", 1, 10, None),
        ("a", 2, 20, 5),
    ]
    assert collect_sorted_rows(
        align_panels(cases_df, tests_df, on=join_keys, how="right")
    ) == [("a", 2, 20, 5), ("a", 3, None, 6)]
    assert collect_sorted_rows(union_by_name(cases_df, tests_df))[-1] == (
        "a",
        3,
        None,
        6,
    )


def test_pivot_keeps_first_value_per_cell(spark):
    rows = [
        ("a", "Not Sure", 2, 5),
        ("a", "Not Sure", 1, None),
        ("a", "Yes", 3, 6),
        ("b", "Other", 4, 7),
    ]
    df = spark.createDataFrame(rows, "k string, answer string, line int, n int")
    wide_df = pivot_wider(
        df, ["k"], "answer", ["Yes", "Not Sure"], {"count": "n"}, "line"
    )
    assert wide_df.columns == ["k", "count_yes", "count_not_sure"]
    assert collect_sorted_rows(wide_df) == [("a", 6, None), ("b", None, None)]


def test_average_rank_averages_ties_and_ranks_nulls_last(spark):
    df = spark.createDataFrame(
        zip("abcde", [5, None, 5, 9, None], strict=True), "k string, score int"
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(with_average_rank(df, "score", ["k"], "rank"))
    ] == [2.5, 4, 2.5, 1, 5]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn(
        "k", F.when(F.col("id") % 3 > 0, F.col("id") * 7919 % 101).otherwise(50)
    )
    numbered_df = number_rows(df, ["k", F.desc("id")], "position")

    rows = numbered_df.withColumn("range", F.spark_partition_id()).collect()
    assert [row.position for row in rows] == list(range(1, 3001))
    assert rows == sorted(rows, key=lambda row: (row.k, -row.id))
    assert len({row.range for row in rows if row.k == 50}) > 1
    assert [row.position for row in tail(numbered_df, "position", 2).collect()] == [
        2999,
        3000,
    ]


def test_day_bitmaps_round_trip_distinct_dates(spark):
    rng = random.Random(5)
    # The second date range spans the Unix epoch, so it includes negative day numbers.
    dates = [day(start + offset) for start in (0, -18500) for offset in range(200)]
    rows = [(rng.choice(["a", "b", None]), rng.choice(dates)) for _ in range(900)]
    df = spark.createDataFrame(rows, "place string, date date")

    assert collect_sorted_rows(
        explode_day_bitmaps(build_day_bitmaps(df, PANEL), PANEL)
    ) == collect_sorted_rows(df.distinct())
    assert quality.panel_key_distinct_ratio(df, PANEL).first() == (
        900,
        len(set(rows)),
        len(set(rows)) / 900,
    )


def test_recency_operators_select_expected_rows_and_dates(spark):
    rows = [
        ("a", day(0), 1),
        ("a", day(7), 2),
        ("a", day(7), None),
        ("b", day(0), 3),
        ("b", day(14), None),
    ]
    df = spark.createDataFrame(rows, "place string, date date, x int")
    null_watermark = recency.global_max(df.where("place = 'c'"))

    assert collect_sorted_rows(
        recency.filter_after_watermark(df, recency.global_max(df.where("place = 'a'")))
    ) == [rows[4]]
    assert (
        collect_sorted_rows(recency.filter_after_watermark(df, null_watermark)) == rows
    )
    assert collect_sorted_rows(
        recency.filter_trailing_days(df, 7)
    ) == collect_sorted_rows(recency.get_latest_rows(df, ["place"]))
    assert collect_sorted_rows(recency.get_latest_rows(df, ["place"])) == [
        rows[1],
        rows[2],
        rows[4],
    ]
    assert collect_sorted_rows(recency.get_complete_dates(df, PANEL, 2, "n")) == [
        (day(0), 2)
    ]
    assert collect_sorted_rows(
        recency.get_last_reported_dates(df, {"counts": "x"})
    ) == [("counts", day(7))]


def test_failed_checks_raise_data_quality_error(spark):
    df = spark.range(3)
    quality.require_unique(quality.compute_distinct_ratio(df), "ids")
    with pytest.raises(quality.DataQualityError, match="only 3 of 6"):
        quality.require_unique(
            quality.compute_distinct_ratio(union_by_name(df, df)), "ids"
        )
    with pytest.raises(quality.DataQualityError, match="3 rows became 6"):
        quality.require_same_count(
            df, join_lookup(df, union_by_name(df, df), "id"), "lookup"
        )


def test_derived_columns_can_reference_earlier_columns(spark):
    pipeline = chain_steps(
        derive_columns(twice="id * 2", id=F.col("twice") + 1),
        lambda df: df.where("id > 1"),
    )
    assert collect_sorted_rows(pipeline(spark.range(2))) == [(3, 2)]


def test_trend_accepts_custom_keys_measure_window_and_steps(spark, tmp_path):
    feed = [
        {"state": "S", "county": "C", "date": day(n), "cases": total}
        for n, total in enumerate([1, 2, 4, 8])
    ]
    trend_df = custom_step_chain(
        spark,
        write_tables(tmp_path, county_cases=feed),
        table="county_cases",
        keys=["state", "county"],
        measure="cases",
        rows=2,
        own_steps=[derive_columns(percent="growth * 100")],
    )
    assert trend_df.columns[3:] == [
        "new_cases",
        "cases_2",
        "avg_2",
        "prior_avg_2",
        "growth",
        "percent",
    ]
    assert collect_sorted_rows(trend_df)[-1] == (
        "S",
        "C",
        day(3),
        4,
        6,
        3.0,
        1.0,
        2.0,
        200.0,
    )


def test_trend_parses_date_strings_and_rejects_other_string_order_columns(
    spark, tmp_path
):
    feed = [("12/30/2020", 5), ("01/01/2021", 10), ("1-1-2021", 99), ("soon", 99)]
    input_dir = write_tables(
        tmp_path,
        case_death=[
            {"state": "S", "submission_date": d, "tot_death": n} for d, n in feed
        ],
    )
    trend_df = custom_step_chain(
        spark, input_dir, "case_death", order="submission_date", measure="tot_death"
    )
    assert [(str(row[1]), row[2]) for row in collect_sorted_rows(trend_df)] == [
        ("2020-12-30", 5),
        ("2021-01-01", 5),
    ]
    with pytest.raises(ValueError, match="is text"):
        custom_step_chain(
            spark,
            input_dir,
            "case_death",
            keys=["line_no"],
            order="state",
            measure="tot_death",
        )


def test_trend_does_not_require_line_numbers(spark, tmp_path):
    feed = [(0, 4, 1), (0, 3, 2), (1, 9, 0)]
    rows = [
        {"country_region": "X", "date": day(n), "retail_change": a, "transit_change": b}
        for n, a, b in feed
    ]
    options = {
        "table": "mobility",
        "keys": ["country_region"],
        "measure": "retail_change",
    }
    for tie_break, expected in [(None, [3, 6]), (["transit_change"], [4, 5])]:
        trend_df = custom_step_chain(
            spark, write_tables(tmp_path, mobility=rows), tie_break=tie_break, **options
        )
        assert [row[2] for row in collect_sorted_rows(trend_df)] == expected


@pytest.mark.parametrize("strict", [False, True])
def test_moving_sum_plan_size_is_constant_for_large_windows(spark, strict):
    values = [None if n == 15 else n * n for n in range(30)]
    df = spark.createDataFrame(
        [("P", n, value) for n, value in enumerate(values)],
        "place string, date int, x long",
    )
    frames = [values[max(n - 9, 0) : n + 1] for n in range(30)]
    expected = [
        None if None in frame or (strict and len(frame) < 10) else sum(frame)
        for frame in frames
    ]
    assert collect_sorted_rows(
        df.select("date", PANEL.moving_sum("x", 10, strict))
    ) == list(enumerate(expected))
    assert (
        get_physical_plan(
            df.select(PANEL.moving_sum("x", 365, strict).alias("sum"))
        ).count("windowspecdefinition")
        <= 3
    )


def test_number_rows_caps_range_partitions_to_keep_file_names_sortable(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_RANGES", 3)
    numbered_df = number_rows(spark.range(100), [F.desc("id")], "n").withColumn(
        "task", F.spark_partition_id()
    )
    assert [row[:2] for row in numbered_df.collect()] == [
        (100 - n, n) for n in range(1, 101)
    ]
    assert {row.task for row in numbered_df.collect()} == {0, 1, 2}


def test_preceding_sum_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(200).withColumn("group", F.col("id") >= 150)
    expected = [
        (n, n >= 150, sum(range(150 if n >= 150 else 0, n))) for n in range(200)
    ]
    assert (
        collect_sorted_rows(with_preceding_sum(df, ["group"], ["id"], "id", "total"))
        == expected
    )
