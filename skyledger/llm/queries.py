"""Predefined corpus queries over a directory of `documents`, `labels` and `pages` Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    exact_dedup,
    jaccard,
    language,
    licenses,
    mixing,
    perplexity,
    piece_model,
    pieces,
    pii,
    pii_patterns,
    quality_rules,
    url_filter,
)
from skyledger.llm.license_texts import TEMPLATES
from skyledger.llm.shingles import JaccardSimilarity

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (5, 2, 1)

SITE_RULES = (
    url_filter.site_rule(url_filter.ALLOW, "org", "/"),
    url_filter.site_rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.site_rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.site_rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.site_rule(url_filter.BLOCK, "com", "/de/"),
)

# Licence phrases whose occurrences are counted.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read_piece_model(tokenizer_dir: str | None = None) -> piece_model.PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return piece_model.load(
        Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR]) / PIECE_MODEL_FILE
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. One of four folds is `held_out` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = language.identify_languages(
        docs, language.fit(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, and all detected `spans`."""
    docs = read_table(spark, data_dir, "documents")
    pattern_matches = F.filter("pii", lambda span: span["by_pattern"])

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(docs, pii.fit_unlabelled(docs)).select(
        "doc_id",
        *map(count_by_kind, pii_patterns.KINDS),
        F.sha2(_format_spans(pattern_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("pii"), "kind").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words `taken` per document, with source weights cycling through 5, 2, 1 and at most three repeats."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        docs, mixing.MixConfig(mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    words_taken = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        "source",
        "copies",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and verdict, using a model trained on those labelled good and not toxic."""
    trusted = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return perplexity.classify(read_table(spark, data_dir, "documents"), trusted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    marked = exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    return pieces.encode_with_round_trip_check(
        read_table(spark, data_dir, "documents"), read_piece_model()
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a 90% Jaccard threshold on three-word shingles."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(words=3, percent=90)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict: the longest matching site `rule` decides, else a non-prose `pattern` match blocks it."""
    verdicts = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), SITE_RULES + url_filter.NON_PROSE_RULES
    )
    rule = F.col("rule")
    is_site_rule = rule.isin([site_rule.name for site_rule in SITE_RULES])
    site_rule = F.when(is_site_rule, rule).alias("rule")
    pattern = F.when(~is_site_rule, rule).alias("pattern")
    return verdicts.select("page_id", "host", "path", site_rule, "verdict", pattern)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, highest coverage, and first and last `BASE_PHRASES` match positions."""
    base_template_ids = [
        index
        for index, template in enumerate(TEMPLATES)
        if template.text in BASE_PHRASES
    ]
    matches = F.col("licenses")
    base_matches = F.filter(
        matches, lambda span: span["template"].isin(base_template_ids)
    )

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return licenses.detect_licenses(
        read_table(spark, data_dir, "documents"), TEMPLATES
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
        _format_spans(matches, "label").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and verdict, calibrated to reject at most 5% of good documents per language."""
    verdicts = quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "level"
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of `label:start:end` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
