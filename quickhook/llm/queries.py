"""Predefined reports over a corpus folder containing the Parquet tables `documents`, `labels` and `pages`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import derive
from quickhook.llm import (
    bpe,
    exact_dedup,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from quickhook.llm.adaptive_ppm import score_adaptively
from quickhook.llm.domains import DomainClassifier
from quickhook.llm.language_scores import UnigramModel, score_language
from quickhook.llm.merkle import Manifest
from quickhook.llm.mixing import Mixture
from quickhook.llm.periodic_runs import find_runs, most_repeated_run
from quickhook.llm.ppm import PartialMatchModel
from quickhook.llm.quality_classifier import QualityClassifier, classify_quality
from quickhook.llm.texts import TEXT
from quickhook.sources.scratch import new_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 40
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

# Target token share per domain: smaller languages are upsampled, and text classified as poor is downsampled.
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.12, "poor": 0.04}

IS_LABEL_HOLDOUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
IS_LANGUAGE_HOLDOUT = "coalesce(crc32(string(doc_id)) % 7 = 2, true)"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, its `kept` flag and the underlying quality probability."""
    scored = quality.assess_quality(_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, counts by kind and a digest of known-pattern spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    known_spans = f"filter(spans, span -> span.kind != '{secret_scan.NOVEL}')"
    return secret_scan.find_secrets(_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *[count_spans(kind) for kind, _, _ in secret_scan.SECRET_PATTERNS],
        f"sha2({format_spans(known_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        count_spans(secret_scan.NOVEL),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain probabilities, and its sampling rate and copy count to meet `DOMAIN_WEIGHTS`."""
    docs = _table(spark, folder, "documents")
    return fit_mixture(spark, folder, docs).rates(docs)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return verified_tokens(_table(spark, folder, "documents")).drop("token_ids")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical exact duplicate, ignoring whitespace, with a digest of the normalised text."""
    digest_expr = f"sha2({exact_dedup.NORMALISED}, 256) AS text_sha256"
    return exact_dedup.exact_duplicates(
        _table(spark, folder, "documents"), carry=[digest_expr]
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component of near-duplicates."""
    components = simhash.near_duplicates(
        _table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return derive(components, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability. Labels of `held_out` rows (1 in 5) are excluded from training."""
    scored = toxicity.score_toxicity(
        _table(spark, folder, "documents"), fit_toxicity(spark, folder)
    )
    return scored.selectExpr(
        "doc_id", f"{IS_LABEL_HOLDOUT} held_out", "score", "int(score >= 0.5) predicted"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so key-based resharding is unsupported."""
    checksum_expr = f"crc32({TEXT}) AS text_crc32"
    assignments = sharding.assign_shards(
        _table(spark, folder, "documents"), N_SHARDS, carry=[checksum_expr]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on all but the `held_out` rows (1 in 7).

    The context length in bytes, `model_order`, is selected using only the training documents.
    """
    docs = _table(spark, folder, "documents")
    train_docs = docs.filter(f"NOT {IS_LANGUAGE_HOLDOUT}")
    baseline = UnigramModel.fit(train_docs)
    model = PartialMatchModel.fit_best(train_docs)
    return score_language(docs, model, baseline).selectExpr(
        "doc_id",
        f"{IS_LANGUAGE_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{baseline.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
        f"{model.order} AS model_order",
    )


def adaptive_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and bits per symbol under an adaptive model of that document alone."""
    return score_adaptively(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability. Labels of `held_out` rows (1 in 5) are excluded from training."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels")
    scored = classify_quality(
        docs, QualityClassifier.fit(docs, labels.filter(f"NOT {IS_LABEL_HOLDOUT}"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_LABEL_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
        "margin",
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's consecutively repeated passages; see `periodic_run_digests`."""
    return periodic_run_digests(_table(spark, folder, "documents"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leaf in the corpus's Merkle manifest, its language's subroot and its inclusion proof."""
    return Manifest.build(_table(spark, folder, "documents")).proofs()


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of all runs and of the collapsed text."""
    runs_csv = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10)), '')"
    return derive(find_runs(docs), strongest=most_repeated_run("runs")).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2({runs_csv}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def audit_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify each row of `copy` against the manifest of `original`, and include a digest of the proof used."""
    siblings_expr = (
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    results = derive(
        Manifest.build(original).verify(copy),
        proof_sha256=f"sha2({siblings_expr}, 256)",
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus's labels, excluding the holdout set."""
    labels = _table(spark, folder, "labels").filter(f"NOT {IS_LABEL_HOLDOUT}")
    return toxicity.ToxicityModel.fit(_table(spark, folder, "documents"), labels)


def fit_mixture(spark: SparkSession, folder: str, docs: DataFrame) -> Mixture:
    """Fit a mixture for `docs`. Domains are learnt from labelled corpus rows: `poor` if low quality, else `lang`."""
    corpus = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels")
    labelled = corpus.select("doc_id", "lang").join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    domains = labelled.selectExpr("doc_id", "IF(quality = 0, 'poor', lang) AS domain")
    return Mixture.fit(
        docs,
        DomainClassifier.fit(corpus, domains, list(DOMAIN_WEIGHTS)),
        DOMAIN_WEIGHTS,
    )


def verified_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, its token count and digests of the ids and decoded bytes."""
    return bpe.round_trip(docs, bpe.read_ranks(RANKS_FILE)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
