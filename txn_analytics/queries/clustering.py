"""PCA and clustering queries over transactions."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.models.linkage import average_linkage
from txn_analytics.models.store import save_projection
from txn_analytics.plans.clustering import (
    CLUSTERS,
    PLACEMENT,
    PLANE,
    Segmentation,
    Segments,
    analyse_sample,
    place_on_kept_segments,
    project,
    refresh_segments,
)
from txn_analytics.plans.preparation import derive_input_features
from txn_analytics.queries.common import (
    NORMALIZED_SQL,
    format_each,
    feature_rows,
    raw_rows,
)
from txn_analytics.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_local_frame,
)
from txn_analytics.schemas import CLUSTERING_FEATURES, SEGMENT_FEATURES
from txn_analytics.sources.inputs import read_input
from txn_analytics.sources.warehouse import Warehouse


@scratch_scope()
def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two principal components of the 16 clustering features, fitted on all transactions."""
    _, projection = project(feature_rows(spark, data_dir, CLUSTERING_FEATURES).frame)
    rows = [
        (component, feature, loading, variance_ratio)
        for component, (loadings, variance_ratio) in enumerate(
            zip(projection.loadings, projection.explained), start=1
        )
        for feature, loading in zip(projection.scaler.features, loadings)
    ]
    schema = "component int, feature_name string, loading double, explained_variance_ratio double"
    return create_local_frame(spark, rows, schema)


def pca_projection(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Project each transaction onto the two principal components and save the projection for use on new rows."""
    projected_df, projection = project(
        feature_rows(spark, data_dir, CLUSTERING_FEATURES).frame
    )
    save_projection(warehouse or Warehouse.scratch(spark), projection)
    return projected_df.select("source_row_id", "class", *PLANE)


def kmeans_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign all transactions to three k-means clusters in PCA space, and save the projection and centroids."""
    features_df = feature_rows(spark, data_dir, CLUSTERING_FEATURES).frame
    segmentation = Segmentation.fit(features_df)
    segmentation.save(warehouse or Warehouse.scratch(spark), features_df)
    return segmentation.place(features_df).select("source_row_id", *PLACEMENT)


@scratch_scope()
def delivery_segmentation_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a segmentation of the raw transactions, reload it, and export the delivered rows' assignments."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _, delivery_features_df = run_concurrently(
        spark,
        lambda: kmeans_clusters(spark, data_dir, warehouse),
        lambda: derive_input_features(spark, data_dir, "deliveries"),
    )
    return place_on_kept_segments(warehouse, delivery_features_df).read()


def hierarchical_clusters_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all transactions to three average-linkage clusters in PCA space."""
    features = feature_rows(spark, data_dir, CLUSTERING_FEATURES)
    projected_df = materialize(
        project(features.frame)[0].select("source_row_id", "row_no", "class", *PLANE)
    )
    return average_linkage(features._replace(frame=projected_df), PLANE, CLUSTERS).drop(
        "row_no"
    )


@scratch_scope()
def cluster_analysis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the fraud-enriched scatter plot sample to CSV with its projection and both clusterings, and return it."""
    assignments_df = analyse_sample(
        feature_rows(
            spark, data_dir, ["amount", "time_seconds", *CLUSTERING_FEATURES]
        ).frame
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .snapshot("cluster_assignments", assignments_df)
        .read()
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refit k-means from the last refresh's centroids (initially ``saved_centroids``), preserving cluster IDs."""
    centroids_df = read_input(spark, data_dir, "saved_centroids")
    return refresh_segments(
        warehouse or Warehouse.scratch(spark), raw_rows(spark, data_dir), centroids_df
    )


def cluster_fraud_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each transaction's nearest saved cluster and return size, fraud and amount statistics per cluster."""
    segments = Segments.of(read_input(spark, data_dir, "saved_centroids"))
    warehouse = warehouse or Warehouse.scratch(spark)
    assignments_table = warehouse.store(
        "segment_assignments", segments.assign(raw_rows(spark, data_dir))
    )
    return segments.profile(assignments_table.read()).drop(*SEGMENT_FEATURES)


CLUSTER_FRAUD_PROFILE_SQL = f"""
with assigned as (
    select class, amount, centre.cluster_no,
           {format_each("pow(coalesce({0}, 0) - centre.{0}, 2)", SEGMENT_FEATURES, " + ")} as distance
    from (select *, unnest((select list(c) from saved_centroids c)) as centre from ({NORMALIZED_SQL}))
    qualify row_number() over (partition by source_row_id order by distance, centre.cluster_no) = 1
)
select cluster_no, count(class) as row_count, count(*) filter (class = 1) as fraud_rows,
       avg((class = 1)::int) as fraud_rate, avg(amount) as mean_amount, coalesce(sum(distance), 0) as inertia
from saved_centroids left join assigned using (cluster_no) group by cluster_no
"""
