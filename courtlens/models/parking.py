"""Models of parking duration, underpayment risk and tariffs.

Both predictors use only categorical features hashed into a fixed-size vector, so unseen or missing values
need no special handling and model size does not grow with the data. Stays with identical features are
aggregated into one weighted row before training, so optimizer iterations never scan the raw stays.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    trim,
)

from courtlens.functions.money import amount
from courtlens.functions.text import filled
from courtlens.functions.times import (
    HOUR,
    MINUTE,
    hour_of_day,
    is_weekend,
    date_to_epoch_seconds,
    epoch_seconds_to_date,
    to_moment,
)
from courtlens.functions.vocabulary import TEMPORARY_CAR
from courtlens.operators.frames import parse_and_drop_nulls
from courtlens.records.parking import has_valid_plate, parse_stay_timestamps
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

TRAINING_END = date(2020, 3, 2)

_NUM_HASHED_FEATURES = 2**14


def parking_duration_model(
    spark: SparkSession, source: Source, split_date: date = TRAINING_END
) -> DataFrame:
    """Predict the duration in minutes of stays starting on or after ``split_date``, using features known at entry.

    Trains a ridge regression on the log duration of stays that ended before ``split_date``.
    """
    entry = struct("start", "carporttypetext", "entermodetext", "carnum")
    stays = checkpoint(
        parse_stay_timestamps(read_table(spark, source, "car_parking"))
        .groupBy("rowkey")
        .agg(F.min(entry).alias("entry"), F.max("end").alias("end"))
        .select("rowkey", "entry.*", "end")
        .withColumn("actual_minutes", (col("end") - col("start")) / MINUTE)
    )

    # Entry hour interacts with car type: residents who arrive in the evening park overnight.
    car_type = trim("carporttypetext")
    hour = hour_of_day("start")
    features = {
        "car_type": car_type,
        "type_and_part_of_day": struct(car_type, floor(hour / 6)),
        "type_and_hour": struct(car_type, hour),
        "type_and_weekend": struct(
            car_type, is_weekend(epoch_seconds_to_date("start"))
        ),
        "entry_mode": trim("entermodetext"),
        "plate_read": has_valid_plate(),
    }
    train_stays = stays.filter(col("end") < date_to_epoch_seconds(split_date))
    training_data = _prepare_training_data(
        train_stays, features, avg(log1p("actual_minutes")).alias("label")
    )
    test_stays = stays.filter(col("start") >= date_to_epoch_seconds(split_date))
    if training_data.isEmpty():
        return test_stays.select(
            "rowkey", "actual_minutes", lit(0.0).alias("predicted_minutes")
        )

    ridge = LinearRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=25
    )
    scored = ridge.fit(training_data).transform(
        _hash_features(_with_categorical_features(test_stays, features), features)
    )
    minutes = greatest(expm1("prediction"), lit(0.0))
    return scored.select("rowkey", "actual_minutes", minutes.alias("predicted_minutes"))


def parking_underpayment_model(
    spark: SparkSession, source: Source, split_date: date = TRAINING_END
) -> DataFrame:
    """Predict the underpayment probability of each chargeable stay that ended on or after ``split_date``.

    Trains a logistic regression on earlier stays. Paid amounts are used only for the label, never as features.
    """
    parking = read_table(spark, source, "car_parking")
    parsed = parse_and_drop_nulls(
        parking,
        end=to_moment("outtime"),
        due=amount("consumemoney"),
        paid=amount("payedmoney"),
    )
    first_exit = struct("end", "exitmodetext", "entermodetext", "courtid", "due")
    stays = checkpoint(
        parsed.filter(col("due") > 0)
        .groupBy("rowkey")
        .agg(
            F.min(first_exit).alias("exit"),
            (F.min("paid") < F.max("due")).alias("underpaid"),
        )
        .select("rowkey", "underpaid", "exit.*")
    )

    features = {
        "exit_mode": trim("exitmodetext"),
        "entry_mode": trim("entermodetext"),
        "court": col("courtid"),
        "fee_size": floor(log2("due")),
        "part_of_day": floor(hour_of_day("end") / 6),
    }
    train_stays = stays.filter(
        col("end") < date_to_epoch_seconds(split_date)
    ).withColumn("label", col("underpaid").cast("double"))
    training_data = _prepare_training_data(train_stays, features, also_by=["label"])
    test_stays = stays.filter(col("end") >= date_to_epoch_seconds(split_date))
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_stays.select(
            "rowkey", "underpaid", lit(min_label or 0.0).alias("risk_score")
        )

    logistic = LogisticRegression(
        weightCol="weight", regParam=5e-4, standardization=False, maxIter=25
    )
    scored = logistic.fit(training_data).transform(
        _hash_features(_with_categorical_features(test_stays, features), features)
    )
    return scored.select(
        "rowkey", "underpaid", vector_to_array("probability")[1].alias("risk_score")
    )


def parking_tariff_fit(
    spark: SparkSession, source: Source, min_stays: int = 5
) -> DataFrame:
    """Estimate each court's effective temporary parking tariff by least-squares regression of fee on hours parked."""
    parking = read_table(spark, source, "car_parking")
    temporary_parking = parking.filter(
        (col("carporttypetext") == TEMPORARY_CAR) & filled("courtid")
    )
    stays = (
        parse_and_drop_nulls(
            parse_stay_timestamps(temporary_parking),
            fee=amount("consumemoney").cast("double"),
        )
        .filter(col("fee") > 0)
        .select("rowkey", "courtid", "start", "end", "consumemoney", "fee")
        .distinct()
        .withColumn("hours", (col("end") - col("start")) / HOUR)
    )
    tariffs = stays.groupBy("courtid").agg(
        count("*").alias("stays"),
        regr_intercept("fee", "hours").alias("base_fee"),
        regr_slope("fee", "hours").alias("hourly_fee"),
        regr_r2("fee", "hours").alias("r_squared"),
        ((F.min("hours") < F.max("hours")) & (F.min("fee") < F.max("fee"))).alias(
            "varied"
        ),
    )
    return tariffs.filter(col("varied") & (col("stays") >= min_stays)).drop("varied")


def _with_categorical_features(
    stays: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    return stays.withColumns(
        {name: expr.cast("string") for name, expr in features.items()}
    )


def _hash_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    ).transform(df)


def _prepare_training_data(
    stays: DataFrame,
    features: Mapping[str, Column],
    *agg_exprs: Column,
    also_by: Sequence[str] = ()
) -> DataFrame:
    aggregated = (
        _with_categorical_features(stays, features)
        .groupBy(*features, *also_by)
        .agg(count("*").alias("weight"), *agg_exprs)
    )
    return checkpoint(_hash_features(aggregated, features))
