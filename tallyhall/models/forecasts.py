"""Forecast next-day penalty probabilities and next-week totals from each player's history.

Every feature is computed over a window that ends before the row it describes, which prevents target leakage. The
most recent period of each league is held out of training and returned with its actual outcome, so the forecasts can
be evaluated.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.periods import weekday
from tallyhall.functions.results import is_solved
from tallyhall.operators.standings import assign_weeks, player_week_window
from tallyhall.operators.windows import preceding_frame, with_totals
from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE, PLAYER, PLAYER_DAY, PLAYER_WEEK
from tallyhall.scratch import materialize

RIDGE_PENALTY = 1e-3
# Number of equal-width buckets used to discretise the share of missed days.
SHARE_BUCKETS = 20
# Prior strength: a player's means are shrunk towards the global mean, as if they had this many extra average days.
PRIOR_DAYS = 3
# After more consecutive unsolved days than this, a player's earlier form is a poor predictor of their next week.
TYPICAL_BREAK_DAYS = 3

_DAY_FEATURES = [
    "weekday",
    "missed_in_a_row",
    "missed_lately",
    "missed_share",
    "has_played",
]


def predict_penalties(
    scores: DataFrame, rules: Rules = DEFAULT_RULES, test_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Predict the ``probability`` of a penalty on each of the ``test_days`` before a league's latest puzzle.

    All features are discrete, so the training days aggregate into a bounded table of feature combinations. A logistic
    regression is fitted to that table, weighted by row count.
    """
    day_features = materialize(_build_day_features(scores, rules, test_days))
    feature_counts = materialize(
        day_features.filter("NOT is_test").groupBy(*_DAY_FEATURES, "penalised").count()
    )
    test_df = day_features.filter("is_test")
    if feature_counts.isEmpty():
        return test_df.select(
            *PLAYER_DAY,
            "penalised",
            (F.col("missed_share") / SHARE_BUCKETS).alias("probability"),
        )

    missed_streak = F.col("missed_in_a_row")
    features = _to_double_array(
        *(F.col("weekday") == day for day in range(1, DAYS_PER_WEEK)),
        *(missed_streak >= length for length in (1, 2, 3, 5, DAYS_PER_WEEK)),
        F.col("missed_lately"),
        F.col("missed_share"),
        F.log1p("missed_share"),
        F.col("has_played"),
        ~F.col("has_played") & (missed_streak > 0),
    )
    label = F.col("penalised").cast("double")
    train_df = feature_counts.select(
        array_to_vector(features).alias("features"), label.alias("label"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY, tol=1e-4).fit(
        train_df
    )
    probability = 1 / (1 + F.exp(-_linear_predictor(model, "features")))
    return test_df.withColumn("features", features).select(
        *PLAYER_DAY, "penalised", probability.alias("probability")
    )


def forecast_weeks(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``forecast`` and ``actual`` total for each player who completed the target week.

    The target week is the one before the league's latest. A linear regression is fitted in a single pass to all
    complete weeks before the target week.
    """
    week_features = materialize(_build_week_features(scores, rules))
    week_features = week_features.withColumn("features", array_to_vector("history"))
    train_df = week_features.filter("NOT is_target")
    target_df = week_features.filter("is_target")
    lower_bound = float(DAYS_PER_WEEK)
    upper_bound = float(DAYS_PER_WEEK * rules.penalty)
    min_actual, max_actual = train_df.agg(F.min("actual"), F.max("actual")).first()
    if min_actual == max_actual:
        prediction = F.lit(
            (lower_bound + upper_bound) / 2 if min_actual is None else float(min_actual)
        )
    else:
        model = LinearRegression(
            labelCol="actual", regParam=RIDGE_PENALTY, solver="normal"
        ).fit(train_df)
        prediction = _linear_predictor(model, "history")
    forecast = F.least(F.greatest(prediction, F.lit(lower_bound)), F.lit(upper_bound))
    return target_df.select(*PLAYER_WEEK, "actual", forecast.alias("forecast"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features_col: str
) -> Column:
    """Build the model's linear predictor as a column expression.

    ``transform`` would ship the model to the executors with its training summary, which can reference the session.
    Spark cannot serialise a session in which any query has used an ``Observation``.
    """
    terms = (
        F.col(features_col)[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def _to_double_array(*features: Column) -> Column:
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def _build_day_features(scores: DataFrame, rules: Rules, test_days: int) -> DataFrame:
    """Build features from the player's preceding days for each scored day before the league's latest puzzle."""
    player_window = Window.partitionBy(*PLAYER).orderBy("puzzle")
    history_window = preceding_frame(player_window)
    last_week_window = player_window.rowsBetween(-DAYS_PER_WEEK, -1)
    penalised = F.col("penalised")
    day_no = F.col("day_no")
    played_day = F.when(~penalised, day_no)
    first_played = F.min(played_day).over(history_window)
    last_played = F.max(played_day).over(history_window)
    # Exclude penalties from before a player joined, since they do not reflect the player's reliability.
    days_as_member = F.coalesce(day_no - first_played, F.lit(0))
    missed_as_member = days_as_member - F.count(played_day).over(history_window)
    missed_share = (missed_as_member + 0.5) / (days_as_member + PRIOR_DAYS)
    return (
        with_totals(scores, LEAGUE, stored=True, newest=(F.max, "puzzle"))
        .filter("score IS NOT NULL AND puzzle < newest")
        .withColumns(
            {
                "penalised": F.col("score") == rules.penalty,
                "day_no": F.row_number().over(player_window),
            }
        )
        .select(
            *PLAYER_DAY,
            "penalised",
            (F.col("puzzle") >= F.col("newest") - test_days).alias("is_test"),
            weekday(F.col("puzzle"), rules).alias("weekday"),
            F.least(
                day_no - 1 - F.coalesce(last_played, F.lit(0)), F.lit(DAYS_PER_WEEK)
            ).alias("missed_in_a_row"),
            F.count_if(penalised).over(last_week_window).alias("missed_lately"),
            F.floor(missed_share * SHARE_BUCKETS).alias("missed_share"),
            first_played.isNotNull().alias("has_played"),
        )
    )


def _build_week_features(scores: DataFrame, rules: Rules) -> DataFrame:
    """Build ``history`` features from earlier weeks for each complete player week up to the league's target week."""
    score = F.col("score")
    weekly_stats = (
        assign_weeks(scores, rules)
        .groupBy(*PLAYER_WEEK)
        .agg(
            F.sum(score).alias("actual"),
            F.count(score).alias("days"),
            F.sum(F.when(is_solved(score), score)).alias("guesses"),
            F.count_if(is_solved(score)).alias("solved"),
            F.max(F.when(is_solved(score), F.col("puzzle"))).alias("last_solved"),
            F.max(F.when(score.isNotNull(), F.col("puzzle"))).alias("last_scored"),
        )
    )
    history_window = preceding_frame(player_week_window())

    def sum_preceding(column: Column | str) -> Column:
        return F.coalesce(F.sum(column).over(history_window), F.lit(0))

    def shrinkage_terms(total: Column, count: Column) -> list[Column]:
        # The second term is the weight of the prior; the regression learns the prior's value.
        return [total / (count + PRIOR_DAYS), PRIOR_DAYS / (count + PRIOR_DAYS)]

    days_since_solved = F.max("last_scored").over(history_window) - F.max(
        "last_solved"
    ).over(history_window)
    is_active = F.coalesce(days_since_solved <= TYPICAL_BREAK_DAYS, F.lit(False))
    form_features = [
        *shrinkage_terms(sum_preceding("guesses"), sum_preceding("solved")),
        *shrinkage_terms(
            sum_preceding("solved"),
            sum_preceding(F.when(F.col("solved") > 0, F.col("days"))),
        ),
        *shrinkage_terms(
            F.lag("actual").over(player_week_window()),
            F.lag("days", default=0).over(player_week_window()),
        ),
        days_since_solved,
    ]
    history = _to_double_array(
        *(F.when(is_active, feature) for feature in form_features),
        is_active,
        days_since_solved >= DAYS_PER_WEEK,
        sum_preceding("solved") == 0,
        sum_preceding("days") == 0,
    )
    target_week = F.col("newest_week") - DAYS_PER_WEEK
    return (
        with_totals(weekly_stats, LEAGUE, newest_week=(F.max, "week_start"))
        .withColumn("history", history)
        .filter((F.col("days") == DAYS_PER_WEEK) & (F.col("week_start") <= target_week))
        .select(
            *PLAYER_WEEK,
            "actual",
            "history",
            (F.col("week_start") == target_week).alias("is_target"),
        )
    )
