"""Features, scores and summaries of uploaded transactions. Each upload is one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import fraud_label, logistic
from riskloom.functions.values import nan_as_null
from riskloom.models.inference import predict_margins, probability
from riskloom.models.store import (
    load_stored_ensemble,
    load_stored_feature_names,
    load_stored_model,
    load_stored_models,
)
from riskloom.operators import ranking, summaries
from riskloom.operators.drift import compute_baseline_drift
from riskloom.operators.features import feature_vector, with_features
from riskloom.operators.joins import join_lookup
from riskloom.operators.quality import check_upload_quality
from riskloom.plans.merging import ResultsTable
from riskloom.plans.scoring import predict_batches, score_batches, score_table
from riskloom.queries.inputs import predict_uploads, read_holdout, read_upload_rows
from riskloom.schema import DERIVED_FEATURES, RESULT_COLUMNS
from riskloom.sources.scratch import materialize, scratch_folder
from riskloom.sources.tables import read_table

TOP_RISK_ROW_LIMIT = 10
INCREMENTAL_MERGE_PASSES = 2


def _read_uploads_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(read_upload_rows(spark, data_dir), ["row_id"], ["upload_id"])


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training data quality checks on every upload, since scoring rejects no rows."""
    return check_upload_quality(
        read_table(spark, data_dir, "uploads"), read_upload_rows(spark, data_dir)
    )


def upload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six derived features for every uploaded row, in file order."""
    return _read_uploads_with_features(spark, data_dir).select(
        "row_id", "upload_id", *DERIVED_FEATURES
    )


def aligned_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors in the regularized model's training order, with a separate label column."""
    features_df = _read_uploads_with_features(spark, data_dir)
    vector = feature_vector(
        features_df, load_stored_feature_names(spark, data_dir, "regularized")
    )
    return features_df.select(
        "row_id", "upload_id", vector.alias("features"), "is_fraud"
    )


def score_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every uploaded row with its probability, rank score, risk category and fraud label."""
    df = read_upload_rows(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return score_table(df, model, output or scratch_folder(spark))


def score_uploads_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploads with the stored calibrated ensemble instead of the raw model."""
    df = read_upload_rows(spark, data_dir)
    scored_df = score_batches(df, load_stored_ensemble(spark, data_dir))
    return scored_df.withColumnRenamed(
        "fraud_probability", "calibrated_probability"
    ).drop("fraud_label")


def upload_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, high-risk, medium-risk and fraud counts, and probability and score ranges, per upload."""
    summary_df = summaries.batch_summary(
        predict_uploads(spark, data_dir), ["upload_id"]
    )
    uploads_df = read_table(spark, data_dir, "uploads").select("upload_id")
    return uploads_df.join(summary_df, "upload_id", "left").fillna(
        0, summaries.HEADLINE_COUNTS
    )


def risk_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploaded rows in each risk category, and how many of them are flagged as fraud."""
    return summaries.category_distribution(
        predict_uploads(spark, data_dir), ["upload_id"]
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of fraud probabilities across all uploads."""
    return summaries.histogram(predict_uploads(spark, data_dir))


def upload_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each upload by risk category, including the number of rows flagged as fraud."""
    summary_df = summaries.batch_summary(
        predict_uploads(spark, data_dir), ["upload_id"]
    )
    return summaries.batch_categories(summary_df, ["upload_id"])


def upload_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of fraud probabilities for each upload."""
    return summaries.histogram(predict_uploads(spark, data_dir), ["upload_id"])


def ranked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uploaded rows by descending fraud probability, within each upload and overall."""
    columns = ["row_id", "upload_id", "fraud_probability"]
    scored_df = materialize(predict_uploads(spark, data_dir).select(*columns))
    upload_ranked_df = materialize(
        ranking.with_suspicion_rank(scored_df, "upload_position", ["upload_id"])
    )
    return ranking.with_suspicion_rank(upload_ranked_df, "overall_position").select(
        *columns,
        fraud_label(F.col("fraud_probability")).alias("fraud_label"),
        "upload_position",
        "overall_position",
    )


def riskiest_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten rows with the highest fraud probability in each upload."""
    top_risk_df = ranking.top_k_by_probability(
        predict_uploads(spark, data_dir), ["upload_id"], TOP_RISK_ROW_LIMIT
    )
    amount = nan_as_null("amount").alias("amount")
    return top_risk_df.select(
        "upload_id", "position", "row_id", "fraud_probability", amount, "memo"
    )


def transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lookup requests to scored rows on upload ID and row index, with nulls for unmatched requests."""
    requests_df = read_table(spark, data_dir, "lookup_requests")
    df = read_upload_rows(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    scored_df = score_batches(df, model, extras=["row_index", "time_s", "amount"])
    join_keys = ["upload_id", "row_index"]
    matched_df = materialize(
        scored_df.join(requests_df.select(*join_keys).distinct(), join_keys)
    )
    return join_lookup(requests_df, matched_df, join_keys, "request_id", "left").select(
        "request_id", *join_keys, "row_id", "time_s", "amount", *RESULT_COLUMNS
    )


def merge_resent_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge uploads into a results table, keeping only the latest upload for each file name."""
    table = ResultsTable(spark, output or scratch_folder(spark))
    table.catch_up(
        read_table(spark, data_dir, "uploads"),
        read_upload_rows(spark, data_dir),
        load_stored_model(spark, data_dir),
        INCREMENTAL_MERGE_PASSES,
    )
    return table.read()


def upload_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift as the KS statistic between each upload's probabilities and the holdout set's."""
    model = load_stored_model(spark, data_dir)
    holdout_df = read_holdout(spark, data_dir)
    baseline_df = holdout_df.select(
        probability(holdout_df, model).alias("fraud_probability")
    )
    scored_df = predict_batches(read_upload_rows(spark, data_dir), model)
    return compute_baseline_drift(scored_df, baseline_df, "upload_id")


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how decisions would change if the regularized model replaced the deployed one."""
    models = list(load_stored_models(spark, data_dir, ["main", "regularized"]).values())
    features_df = _read_uploads_with_features(spark, data_dir)
    margins = predict_margins(features_df, models)
    comparison_df = features_df.withColumns(
        {"current": logistic(margins[0]), "proposed": logistic(margins[1])}
    )
    return summaries.status_moves(comparison_df, "current", "proposed")
