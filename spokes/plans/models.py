"""Model jobs on trips and stations with Spark ML: station clusters, a user-type
classifier, a ride-length regression and an hourly demand forecast.

Training and evaluation are distributed (MLlib estimators and evaluators). Trips are
split into training and held-out rows by a hash of the trip id, so the split is the
same on every run and on any cluster layout. The classifier and the regression return a
prediction for every held-out trip, and metrics next to a trivial baseline, so a reader can see
what the model adds.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.temporal import age_seconds, is_weekend, season_of, with_ride_age
from spokes.operators.spatial import project_points
from spokes.plans.segmentation import cleaned_trips
from spokes.sources.tables import read_table
from spokes.workspace import run_folder, write_table

DEFAULT_CLUSTERS = 8
HOLDOUT_SHARE = 0.2
SEED = 17
FORECAST_HOURS = 7 * 24
#: Few enough, with the other features, for the regression to be solved exactly.
STATION_FEATURES = 1 << 11

METRICS_SCHEMA = "model string, split string, rows bigint, metric string, value double"


def _holdout(df: DataFrame, share: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("trip_id"), F.lit(1000))
    cut = int(round(share * 1000))
    return df.where(bucket >= cut), df.where(bucket < cut)


def station_clusters(stations: DataFrame, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """``id, cluster, easting, northing, distance_m``: k-means on projected positions
    (k-means|| initialisation), with each station's distance to its cluster centre."""
    pts = project_points(stations).where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    n = pts.count()
    if n == 0:
        return pts.sparkSession.createDataFrame([], "id bigint, cluster int, easting double, northing double, distance_m double")
    features = VectorAssembler(inputCols=["easting", "northing"], outputCol="features").transform(pts)
    model = KMeans(k=max(1, min(k, n)), seed=SEED, featuresCol="features", predictionCol="cluster").fit(features)
    centers = model.clusterCenters()
    centre_rows = pts.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)], "cluster int, cx double, cy double"
    )
    assigned = model.transform(features).select("id", F.col("cluster").cast("int"), "easting", "northing")
    return assigned.join(F.broadcast(centre_rows), "cluster").select(
        "id",
        "cluster",
        "easting",
        "northing",
        F.hypot(F.col("easting") - F.col("cx"), F.col("northing") - F.col("cy")).alias("distance_m"),
    )


def _trip_features(clean: DataFrame) -> DataFrame:
    # Lengths that come with the trips are taken as they are: working them out beside all the
    # other features makes code too long for Java to compile.
    timed = clean if "ride_seconds" in clean.columns else with_ride_age(clean).withColumn("ride_seconds", age_seconds())
    return timed.select(
        "trip_id",
        "user_type",
        F.coalesce(F.col("start_station_id").cast("string"), F.lit("unknown")).alias("station"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender_key"),
        F.hour("start_time").cast("double").alias("hour"),
        is_weekend("start_time").cast("double").alias("weekend"),
        F.month("start_time").cast("double").alias("month"),
        season_of("start_time").alias("season"),
        F.log1p(F.greatest(F.col("ride_seconds"), F.lit(0)).cast("double")).alias("log_seconds"),
        F.coalesce((F.col("start_station_id") == F.col("end_station_id")).cast("double"), F.lit(0.0)).alias("round_trip"),
        F.coalesce((F.year("start_time") - F.col("birthyear")).cast("double"), F.lit(-1.0)).alias("age"),
        F.col("birthyear").isNull().cast("double").alias("age_missing"),
    )


def _encoders(cats: list[str]) -> list:
    """Stages that encode the start station and the categories ``cats``. Stations are hashed,
    as a list of them would grow with the data; the categories have a few values each."""
    stages = [FeatureHasher(inputCols=["station"], outputCol="station_vec", numFeatures=STATION_FEATURES)]
    for c in cats:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def user_type_model(clean: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Logistic regression telling customers (label 1) from subscribers, on time of day,
    day type, month, season, ride length, round trip, start station, gender and age.
    Returns each held-out trip with its predicted type and the chance of a customer, and
    accuracy and area under ROC beside the majority-class accuracy. Both are written below
    ``folder``."""
    labelled = _trip_features(clean.where(F.col("user_type").isin("Customer", "Subscriber"))).withColumn(
        "label", (F.col("user_type") == "Customer").cast("double")
    )
    # Iterative training passes over its input many times: keep the features in memory
    # (spilling to disk) instead of re-deriving the cleaned trips on every pass.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = _holdout(labelled)
    cats = ["gender_key", "season"]
    numeric = ["hour", "weekend", "month", "log_seconds", "round_trip", "age", "age_missing"]
    pipeline = Pipeline(
        stages=_encoders(cats)
        + [
            VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in ["station", *cats]], outputCol="features"),
            LogisticRegression(maxIter=25, regParam=0.01, elasticNetParam=0.0, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).first()
    train_rows = train.count()
    pos = stats["pos"] or 0.0
    rows = [
        ("user_type_logistic", "train", train_rows, "rows", float(train_rows)),
        ("user_type_logistic", "holdout", stats["n"], "accuracy", float(stats["acc"] or 0.0)),
        ("user_type_logistic", "holdout", stats["n"], "area_under_roc", float(auc)),
        ("majority_class", "holdout", stats["n"], "accuracy", float(max(pos, 1.0 - pos))),
    ]
    chance = vector_to_array("probability")[1]
    predictions = write_table(
        scored.select(
            "trip_id",
            "user_type",
            F.when(F.col("prediction") == 1, "Customer").otherwise("Subscriber").alias("predicted_type"),
            chance.alias("customer_probability"),
        ),
        f"{folder}/predictions",
    )
    labelled.unpersist()
    return predictions, write_table(clean.sparkSession.createDataFrame(rows, METRICS_SCHEMA), f"{folder}/metrics")


def duration_model(clean: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Linear regression of log ride length on station, time, user type and rider fields;
    returns each held-out trip with its ride length and the predicted one, and RMSE and R^2
    (in log seconds) beside predicting the training mean. Both are written below ``folder``."""
    feats = _trip_features(clean).where(F.col("log_seconds") > 0).withColumn(
        "user_key", F.coalesce(F.col("user_type"), F.lit("unknown"))
    )
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = _holdout(feats)
    cats = ["gender_key", "season", "user_key"]
    numeric = ["hour", "weekend", "month", "round_trip", "age", "age_missing"]
    pipeline = Pipeline(
        stages=_encoders(cats)
        + [
            VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in ["station", *cats]], outputCol="features"),
            LinearRegression(maxIter=25, regParam=0.01, featuresCol="features", labelCol="log_seconds"),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    ev = RegressionEvaluator(labelCol="log_seconds", predictionCol="prediction")
    rmse, r2 = ev.evaluate(scored, {ev.metricName: "rmse"}), ev.evaluate(scored, {ev.metricName: "r2"})
    mean = train.agg(F.avg("log_seconds")).first()[0] or 0.0
    base = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("log_seconds") - F.lit(mean)) ** 2)).alias("rmse")
    ).first()
    rows = [
        ("duration_linear", "holdout", base["n"], "rmse_log_seconds", float(rmse)),
        ("duration_linear", "holdout", base["n"], "r2", float(r2)),
        ("training_mean", "holdout", base["n"], "rmse_log_seconds", float(base["rmse"] or 0.0)),
    ]
    predictions = write_table(
        scored.select(
            "trip_id",
            F.round(F.expm1("log_seconds")).cast("long").alias("ride_seconds"),
            F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_seconds"),
        ),
        f"{folder}/predictions",
    )
    feats.unpersist()
    return predictions, write_table(clean.sparkSession.createDataFrame(rows, METRICS_SCHEMA), f"{folder}/metrics")


def demand_forecast(clean: DataFrame, hours: int = FORECAST_HOURS) -> DataFrame:
    """Expected departures per station for each hour of the week after the last trip.

    A station's rate for an hour of a weekday or weekend day is its departures in that hour
    of such days of the month, over the number of these days in the history. Where the history
    has no such day in that month, all its months count. Every station that had a departure
    gets every hour; one without departures in a slot gets 0.
    """
    starts = clean.where(F.col("start_station_id").isNotNull())
    first, last = starts.agg(F.min("start_time"), F.max("start_time")).first()
    if last is None:
        return starts.select("start_station_id", F.col("start_time").alias("forecast_hour"), F.lit(0.0).alias("expected_departures"))
    # The calendar of the history and of the forecast: a few thousand days at most, as plain
    # dates, so no time zone shifts an hour.
    history = [first.date() + timedelta(days=d) for d in range((last.date() - first.date()).days + 1)]
    known = Counter((d.weekday() >= 5, d.month) for d in history)
    after = last.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    future = []
    for hour in (after + timedelta(hours=h) for h in range(hours)):
        weekend = hour.weekday() >= 5
        months = [hour.month] if known[weekend, hour.month] else range(1, 13)
        days = sum(known[weekend, m] for m in months)
        future += [(hour, weekend, hour.hour, m, max(days, 1)) for m in months]
    slots = starts.sparkSession.createDataFrame(
        future, "forecast_hour timestamp_ntz, weekend boolean, hour int, month int, days int"
    )
    counts = starts.groupBy(
        "start_station_id", is_weekend("start_time").alias("weekend"), F.hour("start_time").alias("hour"), F.month("start_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("departures"))
    found = counts.join(F.broadcast(slots), ["weekend", "hour", "month"]).select(
        "start_station_id", "forecast_hour", (F.col("departures") / F.col("days")).alias("rate")
    )
    every_hour = F.array(*[F.lit(str(after + timedelta(hours=h))).cast("timestamp_ntz") for h in range(hours)])
    grid = counts.select("start_station_id").distinct().select(
        "start_station_id", F.explode(every_hour).alias("forecast_hour"), F.lit(0.0).alias("rate")
    )
    return found.unionByName(grid).groupBy("start_station_id", "forecast_hour").agg(F.sum("rate").alias("expected_departures"))


def station_clusters_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return station_clusters(read_table(spark, root, "stations"))


def user_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    return user_type_model(cleaned_trips(spark, root, lengths=True), run_folder(spark, "user-type-model"))[0]


def trip_duration_regression(spark: SparkSession, root: str) -> DataFrame:
    return duration_model(cleaned_trips(spark, root, lengths=True), run_folder(spark, "duration-model"))[0]


def station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(cleaned_trips(spark, root))
