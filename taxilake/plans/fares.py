"""What trips are charged: estimates before the ride, sums against their parts, refunds, and the dashboards' cube."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions.keys import minute_of_key
from taxilake.plans import silver
from taxilake.plans.pipeline import pipeline
from taxilake.plans.warehouse import lasting_warehouse
from taxilake.session import state_root

#: First and last pickup minute to learn from, and the year to estimate.
LEARN_FROM, LEARN_TO, ESTIMATE_YEAR = 201607010000, 201812312359, 2019
_KNOWN_AT_PICKUP = ("datetime_id", "pu_location_id", "do_location_id", "vendor_id", "passenger_count", "trip_distance")
_GROUPS = ("pickup_zone", "dropoff_zone", "vendor", "hour", "weekday")
_HASHED = 1024  # columns that the groups' values share


def _features(fact: DataFrame) -> DataFrame:
    """What is known at pickup, in the form the model reads."""
    time = minute_of_key("datetime_id")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return fact.withColumns({
        "pickup_zone": text("pu_location_id"), "dropoff_zone": text("do_location_id"), "vendor": text("vendor_id"),
        "hour": F.hour(time).cast("string"), "weekday": F.dayofweek(time).cast("string"),
        "distance": F.coalesce("trip_distance", F.lit(0.0)), "long_distance": F.greatest(F.col("distance") - 10, F.lit(0.0)),
        "passengers": F.coalesce("passenger_count", F.lit(1)).cast("double")})


def learn_charges(trips: DataFrame) -> PipelineModel:
    """A linear model of the total charge, fitted to ``trips`` in one pass over them.

    Zones, vendors, hours and weekdays are hashed, so a value that never occurred in learning
    still gets an estimate.
    """
    hashed = FeatureHasher(inputCols=["distance", "long_distance", "passengers", *_GROUPS], categoricalCols=list(_GROUPS),
                           numFeatures=_HASHED, outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="total_amount", predictionCol="line",
                            solver="normal", regParam=0.01)
    return Pipeline(stages=[hashed, line]).fit(_features(trips).select("total_amount", *hashed.getInputCols()))


def estimate_charges(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``estimated_total``, at least 0, to ``trips``; only what is known at pickup counts."""
    return (model.transform(_features(trips)).withColumn("estimated_total", F.greatest("line", F.lit(0.0)))
            .select(*trips.columns, "estimated_total"))


def fare_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from past trips, store the model, and estimate every trip of the year after.

    The mean error of the model, and that of giving every trip the past median, are stored as
    ``quality.fare_model_error`` beside the estimates.
    """
    wh = lasting_warehouse(spark, source_dir, "fares")
    fact = wh.stage(pipeline(spark, source_dir).fact.select("fact_id", "year", "total_amount", *_KNOWN_AT_PICKUP), "gold.fact_trips")
    past = fact.where(F.col("datetime_id").between(LEARN_FROM, LEARN_TO))
    folder = f"{wh.root}/models/charges-{wh.version + 1}"
    learn_charges(past).write().overwrite().save(folder)
    model = PipelineModel.load(folder)
    found = wh.stage(estimate_charges(fact.where(F.col("year") == ESTIMATE_YEAR), model)
                     .select("fact_id", "datetime_id", "total_amount", "estimated_total"), "gold.fare_estimates")
    median = past.agg(F.median("total_amount")).first()[0]
    error = lambda c: F.avg(F.abs(F.col("total_amount") - c))
    wh.stage(found.agg(F.count("*").alias("trips"), error(F.col("estimated_total")).alias("model_error"),
                       error(F.lit(median)).alias("median_error")), "quality.fare_model_error")
    wh.commit()
    return found


# components -----------------------------------------------------------------------------------

COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge")
HALF_CENT = 0.005


def reconcile_components(unified: DataFrame) -> DataFrame:
    """Per layout and pickup month, how many trips are charged the sum of their components.

    Gaps are taken in exact decimals, since binary sums blur the half cent that decides. Amounts
    beyond their range fall back to binary ones.
    """
    def gap_in(kind: str) -> Column:
        parts = [F.coalesce(F.col(c).try_cast(kind), F.lit(0).cast(kind)) for c in COMPONENTS]
        return F.col("total_amount").try_cast(kind) - sum(parts[1:], parts[0])

    amounts = F.array("total_amount", *COMPONENTS)
    nan = F.exists(amounts, lambda a: F.coalesce(F.isnan(a), F.lit(False)))
    in_range = ~F.exists(amounts, lambda a: F.coalesce(F.abs(a) > 1e15, F.lit(False)))
    gaps = unified.select(
        "schema_version", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
        (F.col("total_amount").isNull() | nan).alias("unpriced"),
        F.when(in_range, gap_in("decimal(24,8)")).alias("exact"), F.when(~in_range, gap_in("double")).alias("rough"))
    gap = F.coalesce(F.col("exact").cast("double"), F.col("rough"))
    priced = ~F.col("unpriced")
    off = priced & (F.abs(gap) > HALF_CENT)
    total = (F.coalesce(F.round(F.sum(F.when(off, F.col("exact"))), 2).cast("double"), F.lit(0.0))
             + F.coalesce(F.sum(F.when(off, F.col("rough"))), F.lit(0.0)))
    return gaps.groupBy("schema_version", "year", "month").agg(
        F.count("*").alias("trips"), F.count_if("unpriced").alias("unpriced_trips"),
        F.count_if(priced & (F.abs(gap) <= HALF_CENT)).alias("balanced_trips"),
        F.count_if(priced & (gap < -HALF_CENT)).alias("undercharged_trips"),
        F.count_if(priced & (gap > HALF_CENT)).alias("overcharged_trips"), total.alias("gap_total"))


def fare_component_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_components(pipeline(spark, source_dir).unified)


# refunds --------------------------------------------------------------------------------------

def settle_refunds(charges: DataFrame, refunds: DataFrame) -> DataFrame:
    """All charges and refunds, each with ``settled``: whether it is one of a cancelled pair.

    A refund cancels a charge of the opposite total with the same vendor, times and zones, a missing
    value being equal to another. Within such a group any two match, so as many are settled on
    each side as the smaller side has, by trip id.
    """
    same = [F.coalesce("vendor_id", F.lit(silver.UNKNOWN_CODE)).alias("vendor_id"), *silver.REFUND_COLUMNS[1:-1]]
    sides = [rows.select("trip_id", *same, "total_amount", F.abs("total_amount").alias("amount"), F.lit(refund).alias("is_refund"))
             for rows, refund in ((charges, False), (refunds, True))]
    group = Window.partitionBy(*silver.REFUND_COLUMNS[:-1], "amount")
    place = F.row_number().over(group.orderBy("is_refund", "trip_id"))  # charges come first
    n_charges, n_refunds = (F.count_if(c).over(group) for c in (~F.col("is_refund"), F.col("is_refund")))
    settled = F.when(F.col("is_refund"), place <= 2 * n_charges).otherwise(place <= n_refunds)
    return sides[0].union(sides[1]).select("trip_id", "pickup_datetime", "total_amount", "is_refund", settled.alias("settled"))


def net_revenue(settled: DataFrame) -> DataFrame:
    """Per pickup month, what was charged, what refunds cancelled of it, and what is left."""
    charge = ~F.col("is_refund")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("total_amount"))), F.lit(0.0))
    months = settled.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")).agg(
        F.count_if(charge).alias("charges"), F.count_if("is_refund").alias("refunds"),
        F.count_if(charge & F.col("settled")).alias("cancelled_charges"),
        F.count_if(F.col("is_refund") & ~F.col("settled")).alias("open_refunds"),
        total(charge).alias("charged_amount"), total(charge & F.col("settled")).alias("cancelled_amount"))
    return months.withColumn("net_amount", F.col("charged_amount") - F.col("cancelled_amount"))


def net_revenue_after_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue by month; the cancelled charges' ids are stored for reports to leave out."""
    state_root(spark)
    p = pipeline(spark, source_dir)
    settled = settle_refunds(p.report_silver, silver.refund_lines(p.bronze_v2)).checkpoint()
    wh = lasting_warehouse(spark, source_dir, "refunds")
    wh.stage(settled.where("settled AND NOT is_refund").select("trip_id"), "gold.cancelled_charges")
    found = wh.stage(net_revenue(settled), "gold.net_revenue")
    wh.commit()
    return found


# cube -----------------------------------------------------------------------------------------

PERIODS = ("all", "year", "quarter", "month")
_MEASURES = ("trips", "passengers", "distance", "revenue", "tips")


def trip_cube(star: DataFrame) -> DataFrame:
    """Trip measures for every mix of period level, region total and payment total.

    The trips are summed once by month, region and payment; the sixteen mixes add up those few
    rows. Whether a row is a total stands in columns of its own, so the group of trips without
    a region is not mistaken for one.
    """
    finest = star.groupBy("year", F.ceil(F.col("month") / 3).cast("int").alias("quarter"), "month", "pu_region_group",
                          "payment_id").agg(
        F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"), F.sum("trip_distance").alias("distance"),
        F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    mixes = F.array(*(F.struct(F.lit(p).alias("period_level"), F.lit(i).alias("depth"), F.lit(r).alias("region_total"),
                               F.lit(t).alias("payment_total"))
                      for i, p in enumerate(PERIODS) for r in (True, False) for t in (True, False)))
    mixed = finest.select("*", F.inline(mixes))
    keys = ["period_level", *(F.when(F.col("depth") >= i, F.col(p)).alias(p) for i, p in enumerate(PERIODS[1:], 1)),
            "region_total", F.when(~F.col("region_total"), F.col("pu_region_group")).alias("pu_region_group"),
            "payment_total", F.when(~F.col("payment_total"), F.col("payment_id")).alias("payment_id")]
    return mixed.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in _MEASURES))


def dashboard_trip_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cube over all trips, as stored in the lasting warehouse; a rerun replaces it."""
    wh = lasting_warehouse(spark, source_dir, "dashboards")
    stored = wh.stage(trip_cube(pipeline(spark, source_dir).star_rows), "gold.trip_cube")
    wh.commit()
    return stored
