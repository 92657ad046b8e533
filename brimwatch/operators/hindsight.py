"""Compare forecasts with owner-provided plans, earlier risk assessments and actual usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.capacity import severity
from brimwatch.functions.columns import first_match, percent
from brimwatch.operators import forecasting, risk
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.vocabulary import THRESHOLDS


def forecast_with_best_model(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each cluster's daily forecast from the model with the best backtest score."""
    backtest_results = forecasting.backtest_and_refit(
        forecasting.build_capacity_series(history), "cluster_name", policy
    )
    return forecasting.build_daily_forecast(backtest_results, policy)


def model_risk(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each cluster's outlook and risk level based on `forecast_with_best_model`."""
    history = checkpoint(history)
    return risk.with_risk(
        risk.build_cluster_outlook(
            history, forecast_with_best_model(history, policy), policy
        ),
        policy,
    )


def compare_forecasts(
    history: DataFrame,
    other_forecast: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    shared_days_only: bool = False,
) -> DataFrame:
    """Compare `other_forecast` with the model forecast for each cluster it covers.

    Gaps are computed as other minus model, over the days present in both. The `model_days_to_*` and
    `other_days_to_*` columns give each forecast's first day at or above each threshold, considering all of its
    days unless `shared_days_only` is set. `history` is read twice, so it should be stored or checkpointed.
    """
    state = checkpoint(risk.get_current_state(history, policy))

    def prepare_forecast(prefix: str, forecast: DataFrame) -> DataFrame:
        return risk.join_forecast_to_state(
            state, forecast.filter("forecast_used_tb IS NOT NULL")
        ).selectExpr(
            "cluster_name",
            "days_ahead",
            f"forecast_used_tb AS {prefix}_tb",
            f"forecast_utilization_pct AS {prefix}_pct",
        )

    model_days = prepare_forecast("model", forecast_with_best_model(history, policy))
    joined = model_days.join(
        prepare_forecast("other", other_forecast),
        ["cluster_name", "days_ahead"],
        "inner" if shared_days_only else "full",
    )
    comparison = (
        joined.withColumn("gap_tb", F.expr("other_tb - model_tb"))
        .groupBy("cluster_name")
        .agg(
            F.expr("count(other_tb) AS other_days"),
            F.expr("count(gap_tb) AS compared_days"),
            F.expr("avg(gap_tb) AS mean_gap_tb"),
            F.expr(
                "max_by(gap_tb, days_ahead) FILTER (WHERE gap_tb IS NOT NULL) AS final_gap_tb"
            ),
            *(
                F.expr(
                    f"min(days_ahead) FILTER (WHERE {prefix}_pct >= {threshold}) AS {prefix}_days_to_{threshold}"
                )
                for threshold in THRESHOLDS
                for prefix in ("model", "other")
            ),
        )
    )
    covered_clusters = comparison.filter("other_days > 0").drop("other_days")
    return state.select("cluster_name", "current_utilization_pct").join(
        covered_clusters, "cluster_name"
    )


def evaluate_warning_accuracy(
    history: DataFrame, holdout_days: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score predicted breaches per threshold, holding out the last `holdout_days` of each cluster's history.

    Only clusters that were below the threshold at the cutoff are included. A positive `mean_lead_days` means
    that breaches occurred later than predicted.
    """
    last_date = F.max("date").over(Window.partitionBy("cluster_name"))
    flagged_history = checkpoint(
        history.withColumn(
            "is_known", F.col("date") <= F.date_sub(last_date, holdout_days)
        )
    )
    actuals = flagged_history.filter("NOT is_known").selectExpr(
        "cluster_name", "date AS forecast_date", "used_capacity_tb AS forecast_used_tb"
    )
    stack_args = ", ".join(
        f"{threshold}, model_days_to_{threshold}, other_days_to_{threshold}"
        for threshold in THRESHOLDS
    )
    outcomes = (
        compare_forecasts(
            flagged_history.filter("is_known"), actuals, policy, shared_days_only=True
        )
        .selectExpr(
            "*",
            f"stack({len(THRESHOLDS)}, {stack_args}) AS (threshold_pct, announced, happened)",
        )
        .filter("current_utilization_pct < threshold_pct")
    )
    counts = outcomes.groupBy("threshold_pct").agg(
        F.expr("count(*) AS cluster_count"),
        F.expr("count_if(announced IS NOT NULL AND happened IS NOT NULL) AS foreseen"),
        F.expr("count_if(announced IS NULL AND happened IS NOT NULL) AS missed"),
        F.expr("count_if(announced IS NOT NULL AND happened IS NULL) AS false_alarms"),
        F.expr("avg(happened - announced) AS mean_lead_days"),
    )
    return counts.withColumns(
        {
            "precision_pct": percent("foreseen", F.expr("foreseen + false_alarms")),
            "recall_pct": percent("foreseen", F.expr("foreseen + missed")),
        }
    )


def compare_risk_levels(previous_risk: DataFrame, current_risk: DataFrame) -> DataFrame:
    """Return the previous and current risk level, and the `change`, for every cluster in either table."""
    compared_columns = ("risk_level", "current_utilization_pct", "days_until_85_pct")
    previous_renamed = previous_risk.select(
        "cluster_name", *compared_columns
    ).withColumnsRenamed(
        {name: f"earlier_{name.removeprefix('current_')}" for name in compared_columns}
    )
    change_conditions = {
        "new": "earlier_risk_level IS NULL",
        "gone": "risk_level IS NULL",
        "worse": severity("risk_level") < severity("earlier_risk_level"),
        "better": severity("risk_level") > severity("earlier_risk_level"),
    }
    joined = previous_renamed.join(
        current_risk.select("cluster_name", *compared_columns), "cluster_name", "full"
    )
    return joined.withColumn("change", first_match(change_conditions, default="same"))
