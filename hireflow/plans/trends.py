"""Quarterly hiring series per department: growth, trend forecast,
anomalies and clusters of hiring profiles.

Each department's series is the 20 calendar quarters 2019 Q1 to 2023 Q4.
Hires are first reduced to counts per (department, quarter); the full grid of
quarters is made by exploding a 20-element sequence per department (a
generator, not a join), and every later step works on that small grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.plans.reports import department_names, with_hire_time

FIRST_YEAR, LAST_YEAR = 2019, 2023
N_QUARTERS = (LAST_YEAR - FIRST_YEAR + 1) * 4


def quarterly_series(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """``department_id, t, year, quarter, hires`` for t = 0..19, zeros filled,
    for departments with at least one counted hire in the range."""
    counted = with_hire_time(hires.select("id", "datetime", "department_id")
                             .join(department_names(departments), "department_id"))
    t = (F.col("hire_year") - FIRST_YEAR) * 4 + F.col("hire_quarter") - 1
    counts = (counted.where(F.col("hire_year").between(FIRST_YEAR, LAST_YEAR))
              .groupBy("department_id", t.alias("t")).agg(F.count(F.lit(1)).alias("hires")))
    grid = (counts.select("department_id").distinct()
            .select("department_id", F.explode(F.sequence(F.lit(0), F.lit(N_QUARTERS - 1))).alias("t")))
    return (grid.join(counts, ["department_id", "t"], "left")
            .select("department_id", "t",
                    (F.floor(F.col("t") / 4) + FIRST_YEAR).cast("int").alias("year"),
                    (F.col("t") % 4 + 1).cast("int").alias("quarter"),
                    F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires")))


def quarter_over_quarter_growth(hires: DataFrame, departments: DataFrame) -> DataFrame:
    series = quarterly_series(hires, departments)
    prev = F.lag("hires").over(Window.partitionBy("department_id").orderBy("t"))
    return (series.withColumn("prev_hires", prev)
            .select("department_id", "year", "quarter", "hires", "prev_hires",
                    F.when(F.col("prev_hires") > 0,
                           (F.col("hires") - F.col("prev_hires")) / F.col("prev_hires"))
                    .cast("double").alias("growth")))


def forecast_next_quarter_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Least-squares line through each department's 20 quarters, extended
    to 2024 Q1 (t = 20), from closed-form sums."""
    series = quarterly_series(hires, departments)
    n = float(N_QUARTERS)
    sums = series.groupBy("department_id").agg(
        F.sum("t").alias("st"), F.sum(F.col("hires").cast("double")).alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("hires").cast("double")).alias("sty"))
    slope = (F.lit(n) * F.col("sty") - F.col("st") * F.col("sy")) / (
        F.lit(n) * F.col("stt") - F.col("st") * F.col("st"))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.lit(n))
    return fitted.select("department_id", F.col("slope").cast("double"),
                         F.col("intercept").cast("double"),
                         (F.col("intercept") + F.col("slope") * F.lit(float(N_QUARTERS)))
                         .cast("double").alias("forecast"))


def hiring_anomaly_quarters(hires: DataFrame, departments: DataFrame,
                            z: float = 3.0) -> DataFrame:
    """Quarters where a department hired more than mean + z * population sd
    of its own 20-quarter series."""
    series = quarterly_series(hires, departments)
    stats = series.groupBy("department_id").agg(
        F.avg("hires").alias("mean_hires"), F.stddev_pop("hires").alias("sd_hires"))
    joined = series.join(stats, "department_id")
    return (joined.where((F.col("sd_hires") > 0)
                         & (F.col("hires") > F.col("mean_hires") + F.lit(z) * F.col("sd_hires")))
            .select("department_id", "year", "quarter", "hires",
                    F.col("mean_hires").cast("double"), F.col("sd_hires").cast("double")))


def cluster_department_hiring_profiles(hires: DataFrame, departments: DataFrame,
                                       k: int = 4, seed: int = 11) -> DataFrame:
    """k-means clusters of departments by the shape of their hiring.

    Each department's 20 quarterly counts are divided by its total, so the
    clusters group seasonality and trend rather than size. Spark ML's
    distributed k-means (k-means|| initialisation) does the clustering.
    ``cluster`` is renumbered 0.. by the smallest department id in it so the
    labels are stable; ``distance`` is to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    series = quarterly_series(hires, departments)
    totals = series.groupBy("department_id").agg(F.sum("hires").alias("_total"))
    shares = (series.join(totals, "department_id")
              .withColumn("_share", F.col("hires") / F.col("_total")))
    profile = shares.groupBy("department_id").agg(
        F.sort_array(F.collect_list(F.struct("t", "_share"))).alias("_p"), F.first("_total").alias("hires"))
    # Sorted so the seeded initialisation sees the same rows in the same
    # partitions on every run (one row per department).
    vectors = profile.select("department_id", "hires",
                             array_to_vector(F.transform("_p", lambda x: x["_share"])).alias("features")
                             ).orderBy("department_id")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_c").fit(vectors)
    centres = model.clusterCenters()
    assigned = model.transform(vectors)
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(centre_arr, F.col("_c") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    labelled = assigned.withColumn("distance", dist)
    order = labelled.groupBy("_c").agg(F.min("department_id").alias("_first"))
    renum = order.withColumn("cluster", (F.dense_rank().over(Window.orderBy("_first")) - 1).cast("int"))
    return labelled.join(renum, "_c").select("department_id", "cluster", "hires",
                                            F.col("distance").cast("double"))
