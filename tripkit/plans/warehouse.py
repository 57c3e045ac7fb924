"""Building the whole warehouse: seed, staging views, dimension, facts and mart.

Models are created in dependency order, each replaced (never appended), so
a rebuild gives the same rows. The data tests run after the build; an
error-level failure marks the build as failed but the report is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import checks, core, staging
from tripkit.sinks.files import snapshot
from tripkit.sinks.tables import replace_table
from tripkit.sources.catalog import replace_view
from tripkit.sources.tables import TripTables


@dataclass
class WarehouseBuild:
    models: DataFrame
    checks: DataFrame
    status: str


def build_warehouse(spark: SparkSession, tables: TripTables, test_run: bool = False) -> WarehouseBuild:
    """Build every model and run the data tests; returns rows per model,
    the test report and the overall status ('success' or 'failed'), which table
    ``build_status`` keeps. A test run caps every staging model at 100 rows."""
    counts: list[tuple[str, str, int]] = []

    seed = replace_table(tables.zones(), "zone_seed")
    counts.append(("zone_seed", "table", seed.count()))

    sg = replace_view(spark, "stg_green_tripdata", staging.trial_limit(staging.stage_green(tables.green()), test_run))
    sy = replace_view(spark, "stg_yellow_tripdata", staging.trial_limit(staging.stage_yellow(tables.yellow()), test_run))
    sf = replace_view(spark, "stg_fhv_tripdata", staging.trial_limit(staging.stage_fhv(tables.fhv()), test_run))
    # the facts and the tests read one stored copy of the staged rows
    sg, sy = snapshot(sg, "stage_green"), snapshot(sy, "stage_yellow")

    dim = replace_table(core.dim_zones(seed), "dim_zones")

    fact = replace_table(core.fact_trips(sg, sy, seed), "fact_trips")
    counts.append(("stage_green", "view", sg.count()))
    counts.append(("stage_yellow", "view", sy.count()))
    counts.append(("stage_fhv", "view", sf.count()))
    counts.append(("dim_zones", "table", dim.count()))
    counts.append(("fact_trips", "table", fact.count()))

    fhv_fact = replace_table(core.fact_fhv_trips(sf, seed), "fact_fhv_trips")
    counts.append(("fact_fhv_trips", "table", fhv_fact.count()))

    mart = replace_table(core.monthly_zone_revenue(fact), "dm_monthly_zone_revenue")
    counts.append(("monthly_zone_revenue", "table", mart.count()))

    report_table, status = checks.stored_suite(sg, sy, mart, seed)
    replace_table(spark.createDataFrame([(status, test_run)], "status string, test_run boolean"), "build_status")
    models = spark.createDataFrame(counts, "model string, materialization string, rows bigint")
    return WarehouseBuild(models=models, checks=report_table, status=status)
