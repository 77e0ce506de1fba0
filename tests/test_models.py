"""Held-out checks of the learned models."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vitrine.functions.periods import month_start
from vitrine.operators.filters import managed_shops, online_listings
from vitrine.plans import jobs
from vitrine.sources.tables import Marketplace


def test_dormancy_scores_rank_next_month_dormant_shops(spark, sf001):
    tables = Marketplace.load(spark, sf001)
    scores = jobs.shop_dormancy_model(spark, sf001)
    managed = managed_shops(tables.shops, tables.managers, jobs.REPORT_MANAGERS).select("shop_id").distinct()
    assert scores.count() == managed.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    listed = (
        online_listings(tables.products)
        .where(month_start(F.col("created_at")) == F.lit(date(2018, 3, 1)))
        .select("shop_id")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    labelled = scores.join(listed, "shop_id", "left").withColumn("label", F.col("listed").isNull().cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_sale_scores_cover_recent_listings(spark, sf001):
    scores = jobs.listing_sale_propensity(spark, sf001)
    assert scores.count() > 0
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.agg(F.min("created_at")).first()[0] >= "2018-01-31"
