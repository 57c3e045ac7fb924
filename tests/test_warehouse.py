"""The whole warehouse build on the smallest table folder."""

from pyspark.sql import functions as F

from tripkit.plans import core, staging
from tripkit.plans.warehouse import build_warehouse
from tripkit.sources.tables import TripTables


def test_build_counts_every_model_and_reports_status(spark, sf0001):
    t = TripTables(spark, sf0001)
    build = build_warehouse(spark, t)
    rows = {r["model"]: (r["materialization"], r["rows"]) for r in build.models.collect()}
    assert list(rows) == ["zone_seed", "stage_green", "stage_yellow", "stage_fhv", "dim_zones", "fact_trips",
                          "fact_fhv_trips", "monthly_zone_revenue"]
    g, y = staging.stage_green(t.green()), staging.stage_yellow(t.yellow())
    assert rows["stage_green"] == ("view", g.count())
    assert rows["stage_yellow"] == ("view", y.count())
    assert rows["fact_trips"] == ("table", core.fact_trips(g, y, t.zones()).count())
    assert rows["zone_seed"] == ("table", 265)
    mart = spark.table("dm_monthly_zone_revenue")
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == rows["fact_trips"][1]
    has_errors = build.checks.where(F.col("status") == "error").count() > 0
    assert build.status == ("failed" if has_errors else "success")
    assert spark.table("build_status").first()["status"] == build.status == spark.table("data_test_status").first()["status"]
    again = {r["model"]: r["rows"] for r in build_warehouse(spark, t).models.collect()}
    assert again == {k: v[1] for k, v in rows.items()}


def test_trial_build_caps_every_staging_model(spark, sf0001):
    build = build_warehouse(spark, TripTables(spark, sf0001), test_run=True)
    rows = {r["model"]: r["rows"] for r in build.models.collect()}
    assert rows["stage_green"] == rows["stage_yellow"] == rows["stage_fhv"] == 100
    assert rows["fact_fhv_trips"] <= 100 and rows["fact_trips"] <= 200


def test_trial_limit_can_be_switched_off(spark, sf0001):
    staged = staging.stage_green(TripTables(spark, sf0001).green())
    capped = staging.trial_limit(staged, True)
    assert capped.count() == 100 == capped.join(staged, ["vendorid", "pickup_datetime"], "left_semi").count()
    assert staging.trial_limit(staged, False).count() == staged.count() > 100
