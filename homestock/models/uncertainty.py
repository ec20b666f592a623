"""Confidence bands for wealth estimates, covering survey sampling error and imputation error.

Home counts come from a sample survey, which publishes a margin of error for each count. The error of an imputed
value combines the variation between ZIPs in its county or state with the error of the donor mean, which is shared
by all cells imputed from that mean. The variances are summed analytically, so the bands are deterministic and need
only one pass over the fact table.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.text import to_number
from homestock.operators.winners import min_row_per_key
from homestock.plans.fact import with_wealth
from homestock.plans.panel import (
    CELL_KEYS,
    OBSERVED,
    load_panel,
    applicable_units,
    build_surveyed_zips,
)
from homestock.plans.prices import load_deflator
from homestock.plans.units import (
    PLACE_YEAR_KEYS,
    TENURE_LINES,
    VACANCY_LINES,
    compute_survey_units,
)
from homestock.settings import CONDO, DEFAULT_SETTINGS, HOUSE, Settings
from homestock.sources.feeds import Feeds, read_feeds
from homestock.sources.schemas import MARGIN_COLUMNS, TENURE_COLUMNS, VACANCY_COLUMNS
from homestock.storage.workspace import materialize

# A margin of error (MOE) is this many standard errors. The markers denote counts with no sampling error.
MOE_Z_SCORE = 1.645
ZERO_MOE_MARKERS = ("*****", "-555555555")

# Assumptions used when no MOE is published: the share of homes sampled over the survey's five years, and the
# variance inflation of the survey design relative to a simple random sample.
SAMPLING_RATE = 0.08
DESIGN_EFFECT = 1.5


def _variance(margin: Column) -> Column:
    moe = to_number(F.replace(F.trim(margin), F.lit("+/-")))
    return F.when(F.trim(margin).isin(*ZERO_MOE_MARKERS), 0.0).when(
        moe >= 0, F.pow(moe / MOE_Z_SCORE, 2)
    )


def compute_sampling_variances(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `variances` per zip_code: a map from survey vintage to the variances of `sf` and `mf` own-use home counts.

    Survey lines are assumed independent, and the shares used to allocate vacant homes are treated as exact.
    A variance is null if any required margin of error is missing or cannot be parsed.
    """

    def sum_variances(
        columns: tuple[str, ...], first_line: int, last_line: int
    ) -> Column:
        margins = F.array(
            *(MARGIN_COLUMNS[name] for name in columns[first_line - 1 : last_line])
        )
        return F.aggregate(
            margins, F.lit(0.0), lambda acc, margin: acc + _variance(margin)
        )

    owned_variances = [
        sum_variances(TENURE_COLUMNS, *TENURE_LINES[name]).alias(f"of_{name}")
        for name in ("own_sf", "own_mf")
    ]
    vacant_variances = [
        sum_variances(VACANCY_COLUMNS, *lines).alias(f"of_{name}")
        for name, lines in VACANCY_LINES.items()
    ]
    zips = compute_survey_units(
        feeds, settings.survey_years, settings.repair_shares
    ).filter("zip_code IS NOT NULL")
    variances_df = zips.join(
        feeds["acs_margins"].select(
            *PLACE_YEAR_KEYS, *owned_variances, *vacant_variances
        ),
        PLACE_YEAR_KEYS,
    ).selectExpr(
        "*",
        "of_vacant_sale + pow(owner_share, 2) * of_vacant_other AS of_vacant",
        "of_own_sf + pow(sf_share, 2) * of_vacant AS sf",
        "of_own_mf + pow(1 - sf_share, 2) * of_vacant AS mf",
    )
    grouped_by_zip = min_row_per_key(
        variances_df, ["zip_code", "vintage"], ["geo_name", "sf", "mf"]
    ).groupBy("zip_code")
    return grouped_by_zip.agg(
        F.expr(
            "map_from_entries(collect_list(struct(vintage, struct(sf, mf)))) AS variances"
        )
    )


def _pooled_variance_exprs(level: str) -> list[str]:
    """Build SQL for a group's contribution to the pooled log-value variance, and the squared wealth exposed to it."""
    return [
        f"coalesce(log_squares - try_divide(log_sum * log_sum, log_count), 0) AS {level}_scatter",
        f"greatest(log_count - 1, 0) AS {level}_freedom",
        f"{level}_squares + coalesce(try_divide({level}_filled * {level}_filled, donors), 0) AS {level}_exposure",
    ]


def wealth_bands(
    fact: DataFrame,
    confidence: float = 0.9,
    sampling_rate: float = SAMPLING_RATE,
    design_effect: float = DESIGN_EFFECT,
) -> DataFrame:
    """Compute state and national wealth per date, with survey and imputation standard errors and a confidence band.

    `fact` must have `source` and `homes_variance` columns. A null variance is assumed proportional to the home count.
    """
    default_variance = (
        f"greatest(homes, 0) * {design_effect * (1 / sampling_rate - 1)}D"
    )
    log_value = f"if(source = '{OBSERVED}' AND value > 0, ln(value), NULL)"
    agg_exprs = {
        "wealth": "sum(avm_tot)",
        "survey_variance": f"sum(coalesce(pow(value_inf_adj, 2), 0) * coalesce(homes_variance, {default_variance}))",
        "donors": f"count_if(source = '{OBSERVED}')",
        "log_count": f"count({log_value})",
        "log_sum": f"sum({log_value})",
        "log_squares": f"sum(pow({log_value}, 2))",
    }
    for level in ("county", "state"):
        agg_exprs[f"{level}_filled"] = f"sum(if(source = '{level}', avm_tot, 0))"
        agg_exprs[f"{level}_squares"] = (
            f"sum(if(source = '{level}', avm_tot * avm_tot, 0))"
        )
    county_df = (
        fact.withColumn("homes", applicable_units())
        .groupBy(*CELL_KEYS, "state", "county")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .selectExpr("*", *_pooled_variance_exprs("county"))
    )
    sum_cols = [
        F.sum(name).alias(name)
        for name in county_df.columns
        if name not in (*CELL_KEYS, "state", "county")
    ]
    state_df = materialize(
        county_df.groupBy(*CELL_KEYS, "state")
        .agg(*sum_cols)
        .selectExpr("*", *_pooled_variance_exprs("state")),
        "state-sums",
    )

    # For lognormal values, the relative variance is exp(variance of the logarithm) - 1.
    pooled_variances = state_df.groupBy("indicator_id").agg(
        *(
            F.expr(
                f"expm1(greatest(try_divide(sum({level}_scatter), sum({level}_freedom)), 0)) AS {level}_variance"
            )
            for level in ("county", "state")
        )
    )
    margin = f"{NormalDist().inv_cdf((1 + confidence) / 2)}D * hypot(survey_error, fill_error)"
    return (
        state_df.join(pooled_variances, "indicator_id")
        .groupingSets([("date", "state"), ("date",)], "date", "state")
        .agg(
            F.expr("if(grouping(state) = 0, 'state', 'nation') AS level"),
            F.sum("wealth").alias("wealth"),
            F.expr("sqrt(sum(survey_variance)) AS survey_error"),
            F.expr(
                "sqrt(sum(county_exposure * county_variance + state_exposure * state_variance)) AS fill_error"
            ),
        )
        .selectExpr(
            *("level", "date", "state", "wealth", "survey_error", "fill_error"),
            *(f"wealth - {margin} AS lower", f"wealth + {margin} AS upper"),
        )
    )


def wealth_uncertainty_bands(
    spark: SparkSession, source: str, confidence: float = 0.9
) -> DataFrame:
    """Return state and national wealth with confidence bands for survey sampling error and imputation error."""
    feeds = read_feeds(spark, source)
    # Join the variances before imputation so that each county's cells stay co-located and can be aggregated locally.
    zips = build_surveyed_zips(feeds, DEFAULT_SETTINGS).join(
        compute_sampling_variances(feeds), "zip_code", "left"
    )
    fact = with_wealth(
        load_panel(feeds, zips=zips).valued_cells(by_zip=False),
        load_deflator(feeds["price_index"]),
    )
    homes_variance = F.expr(
        f"decode(indicator_id, '{HOUSE}', variances[vintage].sf, '{CONDO}', variances[vintage].mf)"
    )
    return wealth_bands(fact.withColumn("homes_variance", homes_variance), confidence)
