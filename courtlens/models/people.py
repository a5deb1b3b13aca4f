"""User type classification, routine clustering and anomaly detection based on door access events."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from courtlens.functions.labels import device_kind
from courtlens.functions.text import filled
from courtlens.functions.times import (
    DAY,
    hour_of_day,
    is_weekend,
    epoch_seconds_to_date,
    period,
    to_moment,
)
from courtlens.functions.vocabulary import (
    DOOR_OPEN_METHODS,
    ACCESS_HOUR_BUCKETS,
    USER_TYPES,
)
from courtlens.operators.frames import join_summary, with_parsed_columns
from courtlens.records.access import most_frequent_user_types, parse_access_timestamps
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

_SEED = 20200225
_DEVICE_TYPE_BUCKETS = 16
_BEHAVIOUR_DIMENSIONS = ("hours", "doors", "courts")
# Key of the peer group containing all users. The other groups are keyed by user type code.
_GLOBAL_PEER_GROUP = 0
# Event count at which a user's score is shrunk to half of its long-run value.
_HALF_CONFIDENCE_EVENT_COUNT = 10


def access_usertype_model(
    spark: SparkSession, source: Source, holdout_suffixes: str = "0123"
) -> DataFrame:
    """Predict user types from behavioural features alone, using a random forest.

    Users whose ID ends in one of ``holdout_suffixes`` are excluded from training for an unbiased comparison
    of ``predicted_type`` and ``actual_type``. Returns predictions for these users and all unlabelled users.
    """
    access = read_table(spark, source, "device_access")
    records = access.select("userid", "usertype", "rowkey").distinct()
    user_types = most_frequent_user_types(records).withColumnRenamed(
        "declared_type", "actual_type"
    )
    users = checkpoint(
        build_behaviour_features(access).join(user_types, "userid", "left")
    )

    needs_prediction = (
        substring("userid", -1, 1).isin(*holdout_suffixes) | col("actual_type").isNull()
    )
    training_data = users.filter(~needs_prediction)
    scoring_data = users.filter(needs_prediction)
    if training_data.isEmpty():
        return scoring_data.select(
            "userid", "actual_type", lit(min(USER_TYPES)).alias("predicted_type")
        )

    classifier = RandomForestClassifier(
        labelCol="actual_type", numTrees=30, maxDepth=8, maxBins=16, seed=_SEED
    )
    scored = classifier.fit(training_data).transform(scoring_data)
    return scored.select(
        "userid", "actual_type", col("prediction").cast("int").alias("predicted_type")
    )


def access_routine_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 5, min_events: int = 20
) -> DataFrame:
    """Cluster frequent users with k-means on the distribution of their events across seven time-of-day buckets."""
    events = (
        parse_access_timestamps(read_table(spark, source, "device_access"), "userid")
        .select("userid", "moment")
        .distinct()
    )
    hour = hour_of_day("moment")
    hour_distribution = array(
        *(
            _fraction_where(hour.between(bucket[0], bucket[-1]))
            for bucket in ACCESS_HOUR_BUCKETS
        )
    )
    users = checkpoint(
        events.groupBy("userid")
        .agg(
            count("*").alias("passes"),
            array_to_vector(hour_distribution).alias("features"),
        )
        .filter(col("passes") >= min_events)
    )
    if users.isEmpty():
        return users.select("userid", "passes", lit(0).alias("segment"))

    model = KMeans(
        k=num_clusters, predictionCol="segment", maxIter=40, tol=1e-3, seed=_SEED
    ).fit(users)
    return model.transform(users).select("userid", "passes", "segment")


def access_unusual_people(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peer-group anomaly scores for users, to support review of shared or stolen credentials.

    Peers are users of the same declared type, or all users for those without a type. Three distributions are
    compared: hour of day, door type, and court (by its rank in the user's own usage). Each is scored as the
    mean surprisal of the user's events under the peer distribution, expressed as a z-score within the peer
    group and shrunk towards 0 for users with few events. ``unusual_score`` is the L2 norm of the positive
    scores; ``main_reason`` is the highest-scoring dimension.

    Every user with an event that has a known court, door and time is scored. IDs containing only spaces are
    excluded: they pool the events of all users whose ID was lost and identify no credential to review.
    """
    access = read_table(spark, source, "device_access").filter(filled(trim("userid")))
    with_types = checkpoint(
        _compute_behaviour_distributions(access).join(
            most_frequent_user_types(access), "userid", "left"
        )
    )
    user_distributions = with_types.withColumn(
        "peers", explode(array_compact(array("declared_type", lit(_GLOBAL_PEER_GROUP))))
    )

    peer_keys = ["peers", "habit"]
    peer_distributions = (
        user_distributions.groupBy(*peer_keys, "value")
        .agg(F.sum("share").alias("peer_share"))
        .withColumn(
            "peer_people", F.sum("peer_share").over(Window.partitionBy(*peer_keys))
        )
    )
    # Weight users equally and use a leave-one-out baseline so that a high-volume account cannot dominate it.
    leave_one_out_share = greatest(col("peer_share") - col("share"), lit(0.0))
    user_surprisals = checkpoint(
        join_summary(user_distributions, peer_distributions, [*peer_keys, "value"])
        .groupBy("userid", "declared_type", "passes", *peer_keys)
        .agg(
            F.sum(
                col("share") * -log((leave_one_out_share + 0.01) / col("peer_people"))
            ).alias("surprise")
        )
    )

    surprisal = col("surprise")
    confidence = col("passes") / (col("passes") + _HALF_CONFIDENCE_EVENT_COUNT)
    mean, mean_square = (
        F.sum(confidence * surprisal**power) / F.sum(confidence) for power in (1, 2)
    )
    peer_stats = user_surprisals.groupBy(*peer_keys).agg(
        mean.alias("mean"), (mean_square - mean**2).alias("variance")
    )
    score = (
        confidence * (surprisal - col("mean")) / sqrt(greatest("variance", lit(0.01)))
    )
    in_group_surprisals = user_surprisals.filter(
        col("peers") == coalesce("declared_type", lit(_GLOBAL_PEER_GROUP))
    )
    return (
        join_summary(in_group_surprisals, peer_stats, peer_keys)
        .withColumn("score", score)
        .groupBy("userid", "declared_type", "passes")
        .agg(
            *(
                F.max(when(col("habit") == dim, col("score"))).alias(f"{dim}_score")
                for dim in _BEHAVIOUR_DIMENSIONS
            ),
            sqrt(F.sum(greatest("score", lit(0.0)) ** 2)).alias("unusual_score"),
            F.max(struct("score", "habit"))["habit"].alias("main_reason"),
        )
    )


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _approx_cardinality(*columns: Column | str) -> Column:
    """Return an aggregate that estimates the distinct count to within a few percent, in constant memory."""
    return approx_count_distinct(xxhash64(*columns))


def build_behaviour_features(access: DataFrame) -> DataFrame:
    """Build per-user ``features`` from access volume, time, location and method. The user type code is not used."""
    events = with_parsed_columns(
        access.filter(filled("userid")), moment=to_moment("updatetime")
    ).withColumns(
        {
            "hour": hour_of_day("moment"),
            "kind": pmod(
                xxhash64(device_kind("devicename")), lit(_DEVICE_TYPE_BUCKETS)
            ),
        }
    )
    hour, event_count = col("hour"), count("*")
    day_count = _approx_cardinality(period("moment", DAY))
    device_count = _approx_cardinality("courtuuid", "devicename")
    features = array(
        event_count,
        day_count,
        device_count,
        _approx_cardinality("courtuuid"),
        event_count / day_count,
        device_count / event_count,
        coalesce(avg(hour), lit(-1)),
        coalesce(stddev_pop(hour), lit(-1)),
        _fraction_where(is_weekend(epoch_seconds_to_date("moment"))),
        *(
            _fraction_where(hour.between(start_hour, start_hour + 1))
            for start_hour in range(0, 24, 2)
        ),
        *(
            _fraction_where(col("description") == method)
            for method in DOOR_OPEN_METHODS
        ),
        *(
            _fraction_where(col("kind") == bucket)
            for bucket in range(_DEVICE_TYPE_BUCKETS)
        ),
    )
    return events.groupBy("userid").agg(array_to_vector(features).alias("features"))


def _compute_behaviour_distributions(access: DataFrame) -> DataFrame:
    """Compute each user's event count (``passes``) and its ``share`` per ``value`` of each dimension (``habit``)."""
    columns = ("userid", "courtuuid", "devicename")
    events = (
        parse_access_timestamps(access, *columns).select(*columns, "moment").distinct()
    )
    dimension_exprs = (
        hour_of_day("moment").cast("string"),
        device_kind("devicename"),
        col("courtuuid"),
    )
    counts = (
        events.withColumns(
            dict(zip(_BEHAVIOUR_DIMENSIONS, dimension_exprs, strict=True))
        )
        .unpivot("userid", list(_BEHAVIOUR_DIMENSIONS), "habit", "value")
        .groupBy("userid", "habit", "value")
        .count()
    )
    # Each window partition has one row per hour, door type or court. Courts are compared by per-user rank.
    user_window = Window.partitionBy("userid", "habit")
    court_rank = (
        row_number().over(user_window.orderBy(desc("count"), "value")).cast("string")
    )
    return counts.select(
        "userid",
        "habit",
        when(col("habit") == "courts", court_rank)
        .otherwise(col("value"))
        .alias("value"),
        F.sum("count").over(user_window).alias("passes"),
        (col("count") / F.sum("count").over(user_window)).alias("share"),
    )
