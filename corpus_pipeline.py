"""Convert raw documents to token IDs: language filtering, exact and near deduplication, source mixing, tokenization.

Each stage consumes the full output of the previous one. Results are materialized as Parquet under
`spark.checkpoint.dir`, so losing an executor only requires recomputing part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import exact_dedup, jaccard, language, mixing, pieces
from skyledger.llm.queries import SOURCE_WEIGHTS, read_piece_model, read_table
from skyledger.llm.shingles import JaccardSimilarity
from skyledger.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' labels and keep documents that are mostly in one known language."""
    return language.filter_by_language_score(docs, language.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% Jaccard threshold on five-word shingles."""
    return jaccard.drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mixing.mix(
        docs, mixing.MixConfig(mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including upsampled copies, as SentencePiece IDs and verify the round trip."""
    return pieces.encode_with_round_trip_check(docs, read_piece_model())


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    The first stage drops null and empty texts, and the second drops duplicate rows. Long texts are not truncated.
    A null ID, language or source does not exclude a row, extra columns reach the last stage unchanged, and empty
    input produces empty output. See each operator's docstring for its tie-breaking and standalone edge-case behaviour.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
