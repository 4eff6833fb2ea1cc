"""Model jobs: vectors, k-means, assignment, sizes, evaluation and projection."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.operators import clustering, evaluation, features, taste
from encore.operators.cluster_counts import compare_cluster_counts
from encore.operators.model_refresh import carry_labels, refreshed_clusters
from encore.plans.common import FEATURE_NAMES, assigned_catalog, prepared_catalog, stored_model
from encore.spec import DEFAULT_SPEC


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weight_features(prepared_catalog(spark, data_dir).zscored)


def run_assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten weighted features of each catalog row packed into one ordered vector."""
    assembled = clustering.assemble_vectors(_weighted(spark, data_dir))
    return assembled.select("track_id", vector_to_array("features_vec").alias("features_vec"))


def run_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-space vector of every track: assembled weighted features, centred and scaled."""
    scaled, _ = clustering.standard_scale(clustering.assemble_vectors(_weighted(spark, data_dir)))
    return scaled.select("track_id", vector_to_array("scaled_features").alias("scaled_features"))


def fit_model(spark: SparkSession, data_dir: str, prepared=None) -> clustering.ClusterModel:
    prepared = prepared or prepared_catalog(spark, data_dir)
    return clustering.kmeans_fit(clustering.scaled_vectors(prepared.zscored))


def run_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cosine k-means centres fitted on the standardised catalog."""
    model = fit_model(spark, data_dir)
    return clustering.model_table(spark, model).select("cluster", "center")


def run_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog track's most similar stored centre; written as a table."""
    assigned = assigned_catalog(prepared_catalog(spark, data_dir), stored_model(spark, data_dir))
    out = storage.new_run_dir(spark, "assign_clusters")
    return storage.write_table(assigned.select("track_id", "cluster", "cosine"), f"{out}/assignments")


def run_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tracks per stored cluster, ordered by cluster id."""
    model = stored_model(spark, data_dir)
    assigned = assigned_catalog(prepared_catalog(spark, data_dir), model)
    return clustering.cluster_sizes(assigned, model)


def _label_expr(model: clustering.ClusterModel):
    pairs = []
    for c in model.ids:
        pairs += [F.lit(c), F.lit(model.labels.get(c))]
    return F.element_at(F.create_map(*pairs), F.col("cluster")) if pairs else F.lit(None).cast("string")


def labelled_tracks(prepared: features.PreparedCatalog, model: clustering.ClusterModel) -> DataFrame:
    """(track_id, track_name, cluster, label) of every catalog track."""
    return assigned_catalog(prepared, model).select("track_id", "track_name", "cluster", _label_expr(model).alias("label"))


def run_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog track's assigned cluster with its stored display label."""
    return labelled_tracks(prepared_catalog(spark, data_dir), stored_model(spark, data_dir))


def _sample(spark: SparkSession, data_dir: str) -> tuple[DataFrame, clustering.ClusterModel]:
    model = stored_model(spark, data_dir)
    assigned = assigned_catalog(prepared_catalog(spark, data_dir), model)
    return evaluation.bounded_sample(assigned.select("track_id", "cluster", *FEATURE_NAMES)), model


def run_bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of at most 10,000 assigned tracks."""
    sample, _ = _sample(spark, data_dir)
    return sample.select("track_id", "cluster")


def run_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the fixed sample under the stored model."""
    sample, _ = _sample(spark, data_dir)
    return evaluation.silhouette(sample)


def run_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette over the whole assigned catalog, within 0.02 at 95% confidence."""
    model = stored_model(spark, data_dir)
    assigned = assigned_catalog(prepared_catalog(spark, data_dir), model)
    return evaluation.silhouette_estimate(assigned.select("track_id", "cluster", *FEATURE_NAMES))


def run_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal coordinates of the sampled tracks and the stored centres."""
    sample, model = _sample(spark, data_dir)
    return evaluation.pca_projection(sample, model)


def run_cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean repaired raw feature values of each stored cluster's tracks."""
    model = stored_model(spark, data_dir)
    prepared = prepared_catalog(spark, data_dir)
    z_cols = [
        (F.col(f) - F.lit(float(prepared.stats.mean[f]))) / F.lit(float(prepared.stats.divisor(f)))
        for f in FEATURE_NAMES
    ]
    assigned = clustering.with_assignment(prepared.imputed, z_cols, model)
    return clustering.cluster_feature_means(assigned, model)


def run_size_adjusted_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored cluster: the multiplier that slightly favours larger clusters."""
    model = stored_model(spark, data_dir)
    prepared = prepared_catalog(spark, data_dir)
    sizes = clustering.collect_sizes(clustering.cluster_sizes(assigned_catalog(prepared, model), model))
    return taste.size_factor_table(spark, sizes, prepared.stats.n_rows, model)


def train_and_write(spark: SparkSession, prepared: features.PreparedCatalog, out_dir: str):
    """Fit the model, write centres, assignments and silhouette; return (model, summary)."""
    model = fit_model(spark, "", prepared)
    model_df = storage.write_table(clustering.model_table(spark, model), f"{out_dir}/model")
    assigned = clustering.assign_clusters(prepared.zscored, model)
    assignments = storage.write_table(
        assigned.select("track_id", "cluster", "cosine", *FEATURE_NAMES), f"{out_dir}/assignments"
    )
    sample = evaluation.bounded_sample(assignments)
    storage.write_table(evaluation.silhouette(sample), f"{out_dir}/silhouette")
    sizes = clustering.cluster_sizes(assignments, model)
    summary = model_df.join(sizes.select("cluster", "n_tracks"), "cluster").select(
        "cluster", "label", "center", "n_tracks"
    )
    return model, summary.orderBy("cluster")


def run_cluster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, label and store five cosine clusters with their sizes and a quality score."""
    out = storage.new_run_dir(spark, "cluster_training")
    _, summary = train_and_write(spark, prepared_catalog(spark, data_dir), out)
    return summary


def run_weighted_cluster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cosine clusters fitted with feature weights that take effect; the model is written with its weights."""
    prepared = prepared_catalog(spark, data_dir)
    model = clustering.kmeans_fit(clustering.weighted_vectors(prepared.zscored))
    assigned = clustering.assign_clusters(features.weight_features(prepared.zscored), model)
    sizes = clustering.cluster_sizes(assigned, model).select("cluster", "n_tracks")
    weights = F.array(*[F.lit(DEFAULT_SPEC.weights[f]) for f in FEATURE_NAMES])
    table = clustering.model_table(spark, model).join(sizes, "cluster").withColumn("weights", weights)
    out = storage.new_run_dir(spark, "weighted_cluster_training")
    return storage.write_table(table, f"{out}/model").select("cluster", "label", "center", "n_tracks")


def run_cluster_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres of each stored cluster's tracks next to its label, to check labels that are fixed by index."""
    model = stored_model(spark, data_dir)
    return clustering.cluster_genres(assigned_catalog(prepared_catalog(spark, data_dir), model), model)


def run_cluster_count_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits of the catalog with 2 to 10 clusters, each with its quality, to check the choice of five."""
    scaled = clustering.scaled_vectors(prepared_catalog(spark, data_dir).zscored)
    return compare_cluster_counts(storage.checkpointed(scaled.select(vector_to_array("scaled_features").alias("v"))))


def run_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters refitted on the current catalog, each with the label of the stored one most like it.

    The new model and each track's new cluster are written as tables.
    """
    out = storage.new_run_dir(spark, "model_refresh")
    stored = stored_model(spark, data_dir)
    prepared = prepared_catalog(spark, data_dir)
    fitted = clustering.kmeans_fit(clustering.scaled_vectors(prepared.zscored), k=len(stored.ids))
    model = carry_labels(fitted, stored)
    storage.write_table(clustering.model_table(spark, model), f"{out}/model")
    assigned = clustering.assign_clusters(prepared.zscored, model).withColumnRenamed("cluster", "new_cluster").drop("cosine")
    both = clustering.assign_clusters(assigned, stored).select("track_id", F.col("new_cluster").alias("cluster"), F.col("cluster").alias("stored_cluster"))
    return refreshed_clusters(storage.write_table(both, f"{out}/assignments"), model, stored)
