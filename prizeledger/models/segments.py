"""Auditor segmentation based on career metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import ratio
from prizeledger.session import materialize


def cluster_handles(
    careers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster handles with k-means on standardised career span, active months and log payout per active month.

    Segments are numbered from 0 in order of their centroid's active months, so that segment ids are
    roughly comparable across runs.
    """
    usd_per_active_month = ratio(
        F.greatest("total_payout_usd", F.lit(0)), F.col("active_months")
    )
    handles = materialize(
        careers.select(
            "handle_norm",
            "span_months",
            "active_months",
            usd_per_active_month.alias("usd_per_active_month"),
        )
    )
    if handles.isEmpty():
        return handles.withColumn("segment", F.lit(0))
    assembled_df = VectorAssembler(
        inputCols=["span_months", "active_months", "log_usd"], outputCol="measures"
    ).transform(handles.withColumn("log_usd", F.log1p("usd_per_active_month")))
    scaled_df = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(scaled_df)
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)),
        key=lambda cluster: (centroids[cluster][1], centroids[cluster][2]),
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return model.transform(scaled_df).select(
        *handles.columns, segment.cast("int").alias("segment")
    )
