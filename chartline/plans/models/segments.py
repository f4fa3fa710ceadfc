"""Cluster tenants into peer groups by their distribution of diagnosis chapters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    zip_with,
)

from chartline.operators.joins import is_broadcastable
from chartline.plans.analytics.diagnoses import chapter_counts
from chartline.sources import lake
from chartline.workspace import Workspace, checkpoint, create_scratch_workspace

_MAX_ATTEMPTS = 25
_MAX_ITERATIONS = 500


def segment_tenants(
    deliveries_df: DataFrame,
    workspace: Workspace,
    num_segments: int = 5,
    min_events: int = 20,
) -> DataFrame:
    """Run k-means on the chapter shares of tenants with at least `min_events` diagnosed events.

    `distance` is the squared distance to the segment's centroid. The centroids are saved to the
    workspace as the segment_profiles table.
    """
    counts_df = chapter_counts(deliveries_df).filter(col("tenant_events") >= min_events)
    chapter_share = struct("chapter_code", col("events") / col("tenant_events"))
    tenants_df = checkpoint(
        counts_df.groupBy("tenantId", "tenant_events").agg(
            map_from_entries(collect_list(chapter_share)).alias("shares")
        )
    )
    # Every k-means task holds the centroids, which have one dimension per chapter.
    codes_df = tenants_df.select(explode(map_keys("shares")).alias("code")).distinct()
    if not is_broadcastable(codes_df):
        raise ValueError(
            "there are too many different chapter codes for profiles to be compared"
        )
    chapters = codes_df.agg(sort_array(collect_list("code"))).scalar()
    profile = transform(
        "chapters", lambda code: coalesce(col("shares")[code], lit(0.0))
    )
    profiles_df = checkpoint(
        tenants_df.withColumn("chapters", chapters).withColumn("profile", profile)
    )
    clustered_df = _assign_segments(profiles_df, num_segments)

    shares_df = clustered_df.select(
        "segment", inline(arrays_zip("chapters", "profile"))
    )
    means_df = shares_df.groupBy("segment", col("chapters").alias("chapter_code")).agg(
        avg("profile").alias("mean_share"), count("*").alias("tenants")
    )
    centroid = sort_array(collect_list(struct("chapter_code", "mean_share")))[
        "mean_share"
    ]
    means_by_segment = workspace.save("segment_profiles", means_df).groupBy("segment")
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    return clustered_df.join(
        means_by_segment.agg(centroid.alias("centre")), "segment"
    ).select(
        "tenantId",
        col("tenant_events").alias("events"),
        "segment",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )


def tenant_segments(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Cluster tenants into five segments by their patients' diagnoses.

    Each tenant can then be benchmarked against its peers instead of all tenants.
    """
    workspace = workspace or create_scratch_workspace(spark, "segments")
    return segment_tenants(lake.deliveries(spark, data_dir), workspace)


def _assign_segments(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    """Add `segment` by running k-means to convergence, retrying if any cluster is empty."""
    num_clusters = profiles_df.select("profile").distinct().limit(num_segments).count()
    if num_clusters < 2:
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="segment",
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )
