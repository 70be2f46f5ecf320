"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding). Cleaned texts are reported as SHA-256 digests; the operators return the full texts.
Training excludes a deterministic subset of the documents, flagged ``held_out``, which can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from tallywatt.llm.decontamination import find_contamination
from tallywatt.llm.katz import KatzModel
from tallywatt.llm.language_id import LanguageIdentifier
from tallywatt.llm.line_dedup import drop_repeated_lines
from tallywatt.llm.near_dedup import find_near_duplicates
from tallywatt.llm.quality import QualityClassifier
from tallywatt.llm.sentence_pieces import Tokenizer
from tallywatt.llm.substring_dedup import remove_repeated_windows
from tallywatt.llm.suffix_dedup import remove_repeated_bytes
from tallywatt.llm.top_k import quantize, top_k

# Minimum quality score to keep a text. Set low because dropping a good text costs more than keeping a poor one.
LEAST_QUALITY = 0.3

TOKENIZER_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return a boolean column flagging documents in the held-out fold. A null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels of the 80% training split."""
    labels = read(spark, data_dir, "labels").where(~held_out(5, 0))
    return QualityClassifier.train(read(spark, data_dir, "documents"), labels)


def load_tokenizer(model_path: str | None = None) -> Tokenizer:
    """Load a tokenizer, defaulting to the 32,000-piece model in the directory given by ``$TOKENIZER_DIR``."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a SentencePiece model's path, or set TOKENIZER_DIR to a folder with {TOKENIZER_FILE}"
        )
    return Tokenizer.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, with a confidence score."""
    docs = read(spark, data_dir, "documents")
    identifier = LanguageIdentifier.train(docs.where(~held_out(5, 0)))
    return identifier.predict(docs).select(
        "doc_id", held_out(5, 0), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of each duplicate 400-byte substring and report the removed spans per document."""
    cleaned = remove_repeated_bytes(_texts(spark, data_dir), length=400)
    n_spans = size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _kept_digest("kept"), "removed"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each cluster."""
    return find_near_duplicates(_texts(spark, data_dir), threshold=0.85).drop("key")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, excluding self-matches."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check that the token ids decode back to the original text."""
    encoded = load_tokenizer(model_path).encode(_texts(spark, data_dir), verify=True)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in at least 10 documents and report the line counts per document."""
    cleaned = drop_repeated_lines(_texts(spark, data_dir), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_digest("text"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word window and report the word counts per document."""
    cleaned = remove_repeated_windows(_texts(spark, data_dir), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", _kept_digest("text"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains at least 80% of the item."""
    return find_contamination(
        _texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model and an add-one-smoothed unigram baseline."""
    docs = _texts(spark, data_dir)
    model = KatzModel.train(docs.where(~held_out(7, 2)), order=3)
    train_tokens = lit(model.statistics.tokens).cast("long").alias("train_tokens")
    scores = model.score(docs.where(held_out(7, 2)), with_training_rows=True)
    return scores.select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and flag those that meet the ``LEAST_QUALITY`` threshold."""
    scored = quality_classifier(spark, data_dir).score(_texts(spark, data_dir))
    predicted = (col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(5, 0), "score", predicted)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _kept_digest(column: str) -> Column:
    return sha2(column, 256).alias("kept_sha256")
