"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from homestock.operators.impute import fill_histories
from homestock.operators.skew import join_summary, prefilter
from homestock.plans import fact, panel, series
from homestock.reports import wealth
from homestock.sources.feeds import read_feeds
from tests.support import configured


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield explain


@pytest.fixture(scope="module")
def rows(spark, source):
    return fact.build_fact_rows(read_feeds(spark, source))


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, source, plan_of
):
    _, pre_shuffle_plan = plan_of(series.month_end_values(spark, source)).split(
        "Exchange"
    )
    assert "partial_max" in pre_shuffle_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, source, plan_of):
    plan = plan_of(panel.attach_nearest_units(spark, source))
    for pushed_filter in (
        "In(indicator_id, [ZCON,ZSFH])",
        "LessThanOrEqual(date,2025-01-01)",
        "In(survey_year",
    ):
        assert pushed_filter in plan
    assert "res_ratio" not in plan
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast|SinglePartition", plan)


def test_fact_table_has_no_shuffle_or_sort_after_explode(rows, plan_of):
    plan = plan_of(rows.drop("source"))
    post_explode_plan = plan.partition("Generate posexplode(cells)")[0]
    assert post_explode_plan != plan
    assert not re.search("Exchange|Sort|Window", post_explode_plan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_zip_reports_reuse_fact_partitioning(rows, plan_of):
    assert (
        "Exchange"
        not in plan_of(wealth.zip_growth(rows)).partition("Generate posexplode(cells)")[
            0
        ]
    )


def test_state_reports_prune_unused_geography_columns(rows, plan_of):
    assert not re.search("city|metro|ruca1", plan_of(wealth.state_growth(rows)))


def test_rankings_apply_group_limit_before_shuffle(rows, plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(wealth.wealthiest_zips(rows)))


def test_prefilter_broadcasts_keys_only_within_limit(spark, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        prefilter(spark.range(9), spark.range(3), limit=3)
    )
    assert "Join" not in plan_of(prefilter(spark.range(9), spark.range(4), limit=3))


@pytest.mark.parametrize(
    "job",
    [
        lambda zips_df: join_summary(
            zips_df, zips_df.groupBy("county").count(), "county"
        ),
        lambda zips_df: fill_histories(zips_df, "id", "series", ["state", "county"]),
    ],
    ids=["join_summary", "fill_histories"],
)
def test_aqe_splits_skewed_county_partition(spark, plan_of, job):
    zips_df = spark.range(6000, numPartitions=8).selectExpr(
        "id",
        "'ZSFH' AS series",
        "'NY' AS state",
        "string(if(id % 3 = 0, 0, id)) AS county",
        "array(struct(DATE '2020-01-31' AS date, double(id) AS value)) AS readings",
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, low_skew_thresholds):
        result_df = job(zips_df)
        assert len(result_df.collect()) == 6000
        assert "skew=true" in plan_of(result_df)
