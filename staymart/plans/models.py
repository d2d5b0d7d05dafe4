"""Models trained with Spark ML on the mart's tables: prices, review polarity, locations, occupancy."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions import review_text as rt
from staymart.plans.calendar import latest_calendar, occupancy_by_neighbourhood_month
from staymart.plans.listings import latest_listings
from staymart.plans.reviews import parse_score_and_cover
from staymart.session import cut_lineage, run_folder
from staymart.sources.tables import Inputs

POLARITY = ["negative", "neutral", "positive"]


def price_features(current: DataFrame) -> DataFrame:
    """Listings with a positive price as model rows: categorical and numeric features, log price label."""
    return current.where(F.col("price") > 0).select(
        "id",
        F.coalesce("room_type", F.lit("(none)")).alias("room_type"),
        F.concat_ws(" / ", "city", "neighbourhood").alias("area"),
        F.log1p(F.col("minimum_nights").cast("double")).alias("log_min_nights"),
        F.coalesce(F.col("availability_365"), F.lit(0)).cast("double").alias("availability"),
        F.col("availability_365").isNull().cast("double").alias("availability_missing"),
        F.log(F.col("price").cast("double")).alias("label"),
    )


def price_pipeline() -> Pipeline:
    """Indexing, one-hot encoding and gradient-boosted trees on the log price."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["room_type", "area"], outputCols=["rt_i", "area_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["rt_i", "area_i"], outputCols=["rt_v", "area_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["rt_v", "area_v", "log_min_nights", "availability", "availability_missing"],
                outputCol="features",
            ),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=2, stepSize=0.1, seed=7),
        ]
    )


def train_price_model(current: DataFrame, seed: int = 7, model_path: str | None = None) -> DataFrame:
    """Fit the price model on 80% of the listings and report held-out error.

    Returns one row per split: rows, RMSE and MAE of the predicted nightly price, and
    the RMSE of always predicting the training median, the baseline to beat.
    """
    # Materialise the model rows once: tree training passes over them many times.
    rows = cut_lineage(price_features(current))
    train, test = rows.randomSplit([0.8, 0.2], seed)
    model = price_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    median = train.agg(F.percentile_approx("label", 0.5)).first()[0]
    out = None
    for name, part in (("train", train), ("test", test)):
        pred = model.transform(part).select(
            F.exp("label").alias("price"), F.exp("prediction").alias("predicted"), F.lit(median).alias("_median")
        )
        m = pred.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("price"), 2))).alias("rmse"),
            F.avg(F.abs(F.col("predicted") - F.col("price"))).alias("mae"),
            F.sqrt(F.avg(F.pow(F.exp("_median") - F.col("price"), 2))).alias("baseline_rmse"),
        ).select(F.lit(name).alias("split"), "*")
        out = m if out is None else out.unionByName(m)
    return out


def polarity_rows(review_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parsed reviews with lexicon score, lexicon coverage flag, polarity label and tokens."""
    label = F.when(F.col("sentiment") >= 0.05, 2.0).when(F.col("sentiment") <= -0.05, 0.0).otherwise(1.0)
    return parse_score_and_cover(review_lines, lexicon).withColumn("label", label).withColumn("tokens", rt.tokens(F.col("review")))


def polarity_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, family="multinomial"),
        ]
    )


def train_polarity_classifier(rows: DataFrame, seed: int = 7):
    """Fit on 80% of the lexicon-covered reviews; return the model and held-out accuracy."""
    labelled = rows.where(F.col("covered")).select("tokens", "label")
    train, test = labelled.randomSplit([0.8, 0.2], seed)
    model = polarity_pipeline().fit(train)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(model.transform(test))
    return model, acc


def label_uncovered(rows: DataFrame, model) -> DataFrame:
    """Predicted polarity of the reviews without any lexicon word."""
    pred = model.transform(rows.where(~F.col("covered")))
    names = F.array(*[F.lit(n) for n in POLARITY])
    return pred.select(
        "file", "line_no", "listing_id",
        names[F.col("prediction").cast("int")].alias("polarity"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def location_clusters(current: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means clusters of listing coordinates, fitted separately per city.

    Cities are few, so the driver loops over them; each fit is a distributed job.
    Listings without a position (0, 0) are left out.
    """
    located = current.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).select(
        "id", "city", "latitude", "longitude"
    )
    assembler = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
    out = None
    for (city,) in located.select("city").distinct().orderBy("city").collect():
        rows = assembler.transform(located.where(F.col("city") == city))
        n = rows.count()
        model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features").fit(rows)
        centers = model.clusterCenters()
        spark = current.sparkSession
        cdf = spark.createDataFrame(
            [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
            "cluster int, center_latitude double, center_longitude double",
        )
        assigned = model.transform(rows).select("id", "city", F.col("prediction").alias("cluster"))
        # k cluster centres: a bounded table.
        part = assigned.join(F.broadcast(cdf), "cluster").select("id", "city", "cluster", "center_latitude", "center_longitude")
        out = part if out is None else out.unionByName(part)
    return out


def occupancy_forecast(monthly: DataFrame, horizon_months: int = 1) -> DataFrame:
    """Next month's occupancy per neighbourhood from a least-squares trend over its months.

    ``monthly`` has city, neighbourhood, month and occupancy. Neighbourhoods with fewer
    than three months use their mean. Forecasts are clipped to [0, 1].
    """
    idx = F.months_between("month", F.lit("2000-01-01")).cast("double")
    m = monthly.withColumn("t", idx)
    fit = m.groupBy("city", "neighbourhood").agg(
        F.regr_slope("occupancy", "t").alias("slope"),
        F.regr_intercept("occupancy", "t").alias("intercept"),
        F.avg("occupancy").alias("mean"),
        F.count(F.lit(1)).alias("months_used"),
        F.max("month").alias("last_month"),
        F.max_by("occupancy", "month").alias("last_occupancy"),
    )
    target = F.add_months("last_month", horizon_months)
    t_next = F.months_between(target, F.lit("2000-01-01")).cast("double")
    trend = F.col("intercept") + F.col("slope") * t_next
    raw = F.when((F.col("months_used") >= 3) & F.col("slope").isNotNull(), trend).otherwise(F.col("mean"))
    return fit.select(
        "city", "neighbourhood", target.alias("month"),
        F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)).alias("forecast_occupancy"),
        "last_occupancy", "months_used",
    )


# Jobs over a source folder --------------------------------------------------------


def price_model_training(spark: SparkSession, source: str) -> DataFrame:
    """Train the price model, store it in the shared folder, return train and test error."""
    current = latest_listings(Inputs(spark, source).listings())
    return train_price_model(current, model_path=run_folder(spark, "price-model"))


def review_polarity_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train on lexicon-labelled reviews and label the reviews the lexicon does not cover."""
    i = Inputs(spark, source)
    # Parsing and scoring run once; the optimizer then iterates over stored rows.
    rows = cut_lineage(polarity_rows(i.review_lines(), i.lexicon()))
    model, _accuracy = train_polarity_classifier(rows)
    return label_uncovered(rows, model)


def listing_location_clusters(spark: SparkSession, source: str, k: int = 8) -> DataFrame:
    return location_clusters(latest_listings(Inputs(spark, source).listings()), k)


def occupancy_forecast_job(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    monthly = occupancy_by_neighbourhood_month(latest_calendar(i.calendar()), latest_listings(i.listings()))
    return occupancy_forecast(monthly)
