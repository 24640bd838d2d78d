"""Convert raw documents to token ids: toxicity filter, exact and near deduplication, domain mixing and tokenization.

Every stage takes the Spark session, the previous stage's output, and the corpus directory, whose labelled rows are used
to train the models. All stages but the last preserve the input columns, regardless of their names. Null text is treated
as empty, the second stage removes duplicate rows, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quickhook.llm import exact_dedup, queries, simhash, toxicity
from quickhook.sources.scratch import new_folder
from quickhook.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose full text is more likely non-toxic than toxic. Duplicates get the same classification."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of similar full-text SimHash fingerprints."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample without replacement that matches each domain's target share of tokens.

    Documents are sampled by the hash of their id. Empty texts use the sampling rate given by the domain prior.
    """
    return queries.fit_mixture(spark, sf_dir, docs).mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids (none for empty text), with digests of the ids and the decoded text."""
    return queries.verified_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs
