"""Daily sensor fault scoring, trained on manually reviewed sensor-days."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    nvl,
    stddev_samp,
    when,
)

from barovane import scratch
from barovane.functions.routing import parse_day_arg
from barovane.models.evaluation import Evaluated
from barovane.operators.counts import is_valid_hour

_SENSOR_DAY_KEYS = ["sensor_id", "day"]

# Daily aggregates of hourly statistics that indicate stuck, noisy, sun-heated or wet sensors.
_FEATURE_AGGREGATES = {
    "warmth": "avg(temperature)",
    "peak": "max(temperature)",
    "swing": "stddev_pop(temperature)",
    "flat_share": "avg(int(step = 0))",
    "jumpiness": "avg(log1p(step))",
    "jitter": "avg(log1p(jitter))",
    "dampness": "avg(humidity)",
    "humidity_swing": "stddev_pop(humidity)",
}
_MISSING_SENTINEL = -1000.0


def score_faults(
    readings: DataFrame, reviews: DataFrame, test_from: str, seed: int = 0
) -> Evaluated:
    """Assign each sensor-day a ``fault_score`` from 0 to 1 using a random forest.

    Each sensor-day is labelled by its latest review with a non-null ``faulty`` value. Labelled days
    before ``test_from`` form the training set. The rest form the test set, evaluated by ROC AUC.
    """
    labels = (
        reviews.filter(col("faulty").isNotNull())
        .groupBy(_SENSOR_DAY_KEYS)
        .agg(max_by("faulty", "review_id").alias("faulty"))
    )
    split = (
        when(col("faulty").isNull(), "unlabelled")
        .when(col("day") < parse_day_arg(test_from), "train")
        .otherwise("test")
    )
    sensor_days, fault_rates = scratch.materialize_measured(
        _build_daily_features(readings)
        .join(labels, _SENSOR_DAY_KEYS, "left")
        .withColumn("split", split),
        train=expr("avg(if(split = 'train', int(faulty), null))"),
        test=expr("avg(if(split = 'test', int(faulty), null))"),
    )
    features = array_to_vector(
        array(*[nvl(name, lit(_MISSING_SENTINEL)) for name in _FEATURE_AGGREGATES])
    )
    sensor_days = sensor_days.withColumns(
        {"features": features, "label": col("faulty").cast("double")}
    )
    if _has_both_classes(fault_rates["train"]):
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=5, minInstancesPerNode=2, seed=seed
        )
        # copy() drops the training summary, whose SparkSession cannot be sent to executors.
        scored = (
            classifier.fit(sensor_days.filter("split = 'train'"))
            .copy()
            .transform(sensor_days)
        )
        scored = scored.withColumn(
            "fault_score", vector_to_array(col("probability"))[1]
        )
    else:
        scored = sensor_days.withColumn("fault_score", lit(fault_rates["train"] or 0.0))
    roc_auc = None
    if _has_both_classes(fault_rates["test"]):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="fault_score", numBins=0
        )
        roc_auc = evaluator.evaluate(scored.filter("split = 'test'"))
    predictions = scored.select(
        *_SENSOR_DAY_KEYS, "record_count", "faulty", "split", "fault_score"
    )
    return Evaluated(
        "fault classifier", predictions, {"area_under_roc": roc_auc}
    ).logged()


def _build_daily_features(readings: DataFrame) -> DataFrame:
    hour = when(is_valid_hour(), col("hour")).alias("hour")
    hourly_stats = readings.groupBy(*_SENSOR_DAY_KEYS, hour).agg(
        count("*").alias("rows"),
        avg("temperature").alias("temperature"),
        stddev_samp("temperature").alias("jitter"),
        avg("humidity").alias("humidity"),
    )
    previous_temperature = lag("temperature").over(
        Window.partitionBy(_SENSOR_DAY_KEYS).orderBy("hour")
    )
    return (
        hourly_stats.withColumn(
            "step", F.abs(col("temperature") - previous_temperature)
        )
        .groupBy(_SENSOR_DAY_KEYS)
        .agg(
            F.sum("rows").alias("record_count"),
            *[
                expr(aggregate).alias(name)
                for name, aggregate in _FEATURE_AGGREGATES.items()
            ],
        )
    )


def _has_both_classes(fault_rate: float | None) -> bool:
    return fault_rate is not None and 0 < fault_rate < 1
