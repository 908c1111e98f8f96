"""Entry points that run each operator with its production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import Vocabulary, encode_documents, load_vocabulary
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import schedule_sources
from riskloom.llm.neighbours import quantize, find_top_inner_products
from riskloom.llm.pii import find_personal_data
from riskloom.llm.pii_rules import RULES
from riskloom.llm.quality import fit_bands, classify_quality, measure_documents
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.toxicity import SeverityModel, grade_toxicity, train_severity_model
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
TOXIC_GRADES = 3
EMBEDDING_SCALE = 256
QUERY_ID_STRIDE = 50
NUM_NEIGHBOURS = 5


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train the severity model on the labelled documents, refining their binary toxicity labels into grades."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return train_severity_model(
        read_table(spark, data_dir, "documents"), labels, refine_into=TOXIC_GRADES
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-based PII spans, and list them together with the learned spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    doc_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: ~span.learned)
    ).select(
        "doc_id",
        *(count_rule_spans(rule.kind) for rule in RULES),
        F.sha2(serialize_spans(F.col("base")), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("base")).cast("bigint").alias("n_learned"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document's toxicity with a model trained on the labelled documents."""
    return grade_toxicity(
        read_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id, return the five other embeddings with the highest quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    return find_top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents, with each source weighted by the square root of its size."""
    return schedule_sources(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, vocabulary(tokenizer_dir), decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document using compression ratio bands fitted to the documents labelled as high quality."""
    metrics = materialize(measure_documents(read_table(spark, data_dir, "documents")))
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    return classify_quality(
        metrics, fit_bands(metrics.join(trusted_ids, "doc_id", "left_semi"))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
