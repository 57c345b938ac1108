"""Next-hour forecasts of volatility and spike probability for each symbol."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR, floor_time, add_seconds
from quotemill.operators.alerts import SPIKE_THRESHOLD
from quotemill.operators.quotes import TICK_ORDER, extract_change_magnitudes
from quotemill.operators.ranking import last_per_group

MIN_FORECAST_EXAMPLES = 10
CONSTANT_RANGE_TOLERANCE = 1e-9
# The most recent hours are held out from training as the test set.
TEST_HOURS = 24


def forecast_volatility(
    ticks: DataFrame, min_examples: int = MIN_FORECAST_EXAMPLES
) -> DataFrame:
    """Forecast each symbol's next-hour volatility with a lag-1 linear regression."""
    hourly_stats = _group_by_symbol_hour(ticks).agg(F.avg("size").alias("volatility"))
    target = F.col("later")
    predictor = F.when(F.isnotnull("later"), F.col("volatility"))
    is_constant = F.max(predictor) - F.min(predictor) < CONSTANT_RANGE_TOLERANCE
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(target, predictor))
    intercept = F.avg(target) - slope * F.avg(predictor)
    return (
        hourly_stats.withColumn("later", _next_hour_value("volatility"))
        .groupBy("symbol")
        .agg(
            F.count(target).alias("examples"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            add_seconds(F.max("hour_start"), HOUR).alias("forecast_hour"),
            (intercept + slope * F.max_by("volatility", "hour_start")).alias(
                "forecast"
            ),
        )
        .filter(F.col("examples") >= min_examples)
    )


def build_spike_examples(ticks: DataFrame) -> DataFrame:
    """Build end-of-hour features per symbol, labelled with whether the next hour ``spiked``.

    ``spiked`` is null if the next hour has no ticks.
    """
    has_change = F.col("size") > 0
    last_change = F.max(F.when(has_change, F.struct(*TICK_ORDER, "size")))["size"]
    hourly_stats = _group_by_symbol_hour(ticks).agg(
        F.max("size").alias("peak_change"),
        last_change.alias("last_change"),
        F.count_if(has_change).alias("changes_given"),
    )
    # Some feeds do not report a price change, so forward-fill from the last hour that had one.
    by_hour = Window.partitionBy("symbol").orderBy("hour_start")
    return hourly_stats.withColumns(
        {
            "last_change": F.zeroifnull(
                F.last("last_change", ignorenulls=True).over(by_hour)
            ),
            "spiked": _next_hour_value("peak_change") > SPIKE_THRESHOLD,
        }
    )


def fit_spike_model(examples: DataFrame) -> PipelineModel:
    """Fit a next-hour spike classifier on the labelled rows from :func:`build_spike_examples`.

    With only one class, the model always predicts the base rate; with no labels, it predicts 0.5.
    """
    label = F.col("spiked").cast("double")
    labelled = examples.filter(F.isnotnull("spiked")).withColumn("label", label)
    (base_rate,) = labelled.agg(F.avg("label")).first()
    if base_rate in (None, 0, 1):
        baseline_sql = f"SELECT *, {0.5 if base_rate is None else base_rate}D AS score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=baseline_sql)])
    regression = LogisticRegression(regParam=1e-3, tol=1e-4)
    return PipelineModel([regression.fit(_with_spike_feature_vector(labelled))])


def score_spikes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the next-hour spike probability, to rows from :func:`build_spike_examples`."""
    scored = model.transform(_with_spike_feature_vector(examples))
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*examples.columns, "score")


def predict_next_hour_spikes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict next-hour spikes from each symbol's latest :func:`build_spike_examples` row."""
    latest = last_per_group(examples, ["symbol"], ["hour_start"])
    forecast_hour = add_seconds("hour_start", HOUR).alias("forecast_hour")
    return score_spikes(model, latest).select(
        "symbol", forecast_hour, "peak_change", "score"
    )


def _group_by_symbol_hour(ticks: DataFrame) -> GroupedData:
    return extract_change_magnitudes(ticks).groupBy(
        "symbol", floor_time("event_time", HOUR).alias("hour_start")
    )


def _next_hour_value(column: str) -> Column:
    by_hour = Window.partitionBy("symbol").orderBy("hour_start")
    is_consecutive = F.lead("hour_start").over(by_hour) == add_seconds(
        "hour_start", HOUR
    )
    return F.when(is_consecutive, F.lead(column).over(by_hour))


def _with_spike_feature_vector(examples: DataFrame) -> DataFrame:
    features = F.array(
        F.log1p("peak_change"),
        F.log1p("last_change"),
        F.tanh(F.col("last_change") - SPIKE_THRESHOLD),
        F.log1p("changes_given"),
    )
    return examples.withColumn("features", array_to_vector(features))
