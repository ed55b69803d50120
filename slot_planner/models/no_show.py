"""No-show prediction for appointments, so that their slots can be refilled."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from slot_planner.arguments import to_date_value
from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.operators.census import count_by_group
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.plans.clinics import with_day_capacity
from slot_planner.scratch import checkpoint_table

APPOINTMENT_COLUMNS = ("visit_id", "city", "booked_day")
# Features available at booking time. Numeric values are clamped so that data entry errors cannot dominate.
FEATURES = {
    "channel": "channel",
    "dose": "string(dose_no)",
    "reminders": "double(least(greatest(reminders, 0), 5))",
    "reminders_known": "reminders IS NOT NULL",
    "requested": "request_id IS NOT NULL",
    "weekend": "weekday(booked_day) >= 5",
    "lead_days": "double(least(greatest(datediff(booked_day, date(booked_at)), 0), 90))",
}
HASHED_FEATURES = 2_048
RIDGE_PENALTY = 0.001
# With so few features, the loss converges to five digits well before this limit.
MAX_ITERATIONS = 20
# Prior standard deviation of a city's log-odds offset from the global model.
CITY_SPREAD = 0.2


@dataclass(frozen=True)
class NoShowModel:
    """A logistic regression on booking features, plus a per-city log-odds offset (``shift``)."""

    regression: PipelineModel
    city_shifts: DataFrame

    @classmethod
    def fit(cls, visits: DataFrame) -> NoShowModel:
        """Train on the visits whose outcome is ``no_show`` or ``given``.

        Visits with identical features and label are first aggregated into weighted rows, so the
        training set that the optimizer iterates over barely grows with the number of visits.
        """
        featurized = _with_features(visits.filter("outcome IN ('no_show', 'given')"))
        labelled = featurized.withColumn("label", expr("double(outcome = 'no_show')"))
        group_cols = [*FEATURES, "label"]
        city_counts = checkpoint_table(
            count_by_group(
                deduplicate_feed(labelled, "visit_id", "city", *group_cols),
                ["city", *group_cols],
                "weight",
            )
        )
        train_df = city_counts.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))
        # One featureless pseudo-observation per class keeps the fit finite when either or both classes are missing.
        prior = visits.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS weight"
        )
        stages = [
            FeatureHasher(
                inputCols=list(FEATURES),
                outputCol="features",
                numFeatures=HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="weight",
                regParam=RIDGE_PENALTY,
                maxIter=MAX_ITERATIONS,
                family="binomial",
            ),
        ]
        regression = Pipeline(stages=stages).fit(
            checkpoint_table(train_df.unionByName(prior, allowMissingColumns=True))
        )

        # Take one Newton step from zero. Cities with few visits are shrunk towards the global rate.
        shift_expr = f"sum(weight * (label - p)) / (sum(weight * p * (1 - p)) + {CITY_SPREAD**-2}D) AS shift"
        return cls(
            regression,
            _with_probability(regression, city_counts)
            .groupBy("city")
            .agg(expr(shift_expr)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NoShowModel:
        return cls(
            PipelineModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/city_shifts"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory, so that bookings can be scored without retraining."""
        self.regression.save(f"{path}/regression")
        self.city_shifts.write.parquet(f"{path}/city_shifts")

    def score(self, visits: DataFrame) -> DataFrame:
        """Return ``visit_id``, ``city``, ``booked_day`` and the no-show ``risk`` predicted from booking features."""
        bookings = deduplicate_feed(
            _with_features(visits), *APPOINTMENT_COLUMNS, *FEATURES
        )
        scored = _with_probability(
            self.regression, lookup_join(bookings, self.city_shifts, "city", "left")
        )
        return scored.selectExpr(
            *APPOINTMENT_COLUMNS, "p / (p + (1 - p) * exp(-coalesce(shift, 0))) AS risk"
        )


def predict_no_show_risks(visits: DataFrame, from_day: date | str) -> DataFrame:
    """Score the visits booked for ``from_day`` or later, training on those booked for earlier days."""
    is_upcoming = col("booked_day") >= to_date_value(from_day, "from_day")
    return NoShowModel.fit(visits.filter(~is_upcoming)).score(
        visits.filter(is_upcoming)
    )


def overbooking_plan(
    visits: DataFrame,
    clinics: DataFrame,
    from_day: date | str,
    drive: Drive = DEFAULT_DRIVE,
    overflow_chance: float = 0.05,
) -> DataFrame:
    """Compute daily ``standby_places`` from ``from_day`` onwards, using the no-show risks of non-cancelled visits."""
    if not 0 < overflow_chance < 1:
        raise ValueError(
            f"overflow_chance must lie between 0 and 1, not {overflow_chance!r}"
        )
    risks = predict_no_show_risks(
        visits.filter("NOT outcome <=> 'cancelled'"), from_day
    )
    return standby_places(risks, clinics, drive, overflow_chance)


def standby_places(
    risks: DataFrame, clinics: DataFrame, drive: Drive, overflow_chance: float
) -> DataFrame:
    """Compute how many people each city can invite on ``standby`` for each ``booked_day``.

    This is the day's ``capacity`` minus an upper bound on attendance that is exceeded with probability
    ``overflow_chance``. The no-show count is approximated as normal, with mean and variance derived
    from the visits' risks. The approximation is conservative as long as risks are below 0.5.
    """
    z_score = NormalDist().inv_cdf(1 - overflow_chance)
    no_show_lower_bound = f"floor(sum(risk) - greatest({z_score}D * sqrt(sum(risk * (1 - risk))) - 0.5, 0))"
    daily_stats = (
        risks.filter("city IS NOT NULL")
        .groupBy("city", "booked_day")
        .agg(
            count("*").alias("booked"),
            F.sum("risk").alias("expected_no_shows"),
            expr(f"count(*) - greatest({no_show_lower_bound}, 0) AS most_coming"),
        )
    )
    standby = expr("greatest(capacity - most_coming, 0)")
    return (
        with_day_capacity(daily_stats, clinics, drive)
        .withColumn("standby", standby)
        .drop("most_coming")
    )


def _with_features(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {name: expr(expression) for name, expression in FEATURES.items()}
    )


def _with_probability(regression: PipelineModel, bookings: DataFrame) -> DataFrame:
    return regression.transform(bookings).withColumn(
        "p", vector_to_array("probability")[1]
    )
