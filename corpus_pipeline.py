"""From raw documents to training tokens: drop toxic texts and near duplicates, mask, mix and encode.

Each stage takes the SparkSession, the previous stage's output DataFrame, and the input table directory.
All stages except the last return the same columns as the ``documents`` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import encode_documents
from riskloom.llm.mixing import mix_sources
from riskloom.llm.pii import mask_personal_data
from riskloom.llm.queries import severity_model, vocabulary
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import get_session
from riskloom.sources.scratch import scratch_folder, scratch_scope
from riskloom.sources.tables import read_table, replace_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each SimHash group."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags and recompute ``n_chars``."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, dropping documents over each source's quota."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, with a SHA-256 hash of the decoded text for auditing."""
    return encode_documents(docs, vocabulary(), decode_again=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_identifiers),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final DataFrame.

    Each stage's result is written to ``<output_dir>/<stage_name>`` and read back.
    A scratch directory is used if ``output_dir`` is not set.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or scratch_folder(spark)
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            docs = replace_table(
                stage_fn(spark, docs, sf_dir), f"{base_dir}/{stage_name}"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder in which to write each stage's result")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, arguments.output)
