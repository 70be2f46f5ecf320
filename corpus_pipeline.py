"""Corpus pipeline: quality filtering, line deduplication, near-deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All but the last preserve the input columns, whatever their names. Every stage processes
texts without truncation, treats null text as empty, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, size, when

from tallywatt.llm import queries
from tallywatt.llm.decontamination import drop_contaminated_with_originals
from tallywatt.llm.line_dedup import drop_repeated_lines
from tallywatt.llm.near_dedup import drop_near_duplicates
from tallywatt.llm.support.columns import unique_column_name
from tallywatt.llm.support.scratch import Scratch, stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents. Without labels, nothing is dropped.

    The threshold is inclusive. Texts with no words all get the same score, and duplicate rows are kept or dropped together.
    """
    score_col = unique_column_name(docs, "score")
    scored_df = queries.quality_classifier(spark, sf_dir).score(docs, score_col)
    return scored_df.where(col(score_col) >= queries.LEAST_QUALITY).drop(score_col)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line found in at least ten documents, and update ``n_chars``.

    Documents left blank are dropped. Those with no lines removed are unchanged, even if null or empty.
    Duplicate rows count as one document, and each gets the same result.
    """
    aliases = {
        name: f"other_{index}"
        for index, name in enumerate(docs.columns)
        if name not in ("doc_id", "text")
    }
    flagged_df = docs.toDF(
        *(aliases.get(name, name) for name in docs.columns)
    ).withColumn("had_text", isnotnull("text"))
    deduplicated_df = drop_repeated_lines(flagged_df, min_docs=10, keep_first=True)
    is_changed = col("n_dropped") > 0
    updated_columns = {"text": when(col("had_text"), col("text"))}
    if "n_chars" in aliases:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(is_changed, text_length).otherwise(
            col(aliases["n_chars"])
        )
    output_columns = (
        updated_columns.get(name, col(aliases.get(name, name))).alias(name)
        for name in docs.columns
    )
    return deduplicated_df.where(~is_changed | col("text").rlike(r"\S")).select(
        *output_columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and every document with no words.

    Duplicate rows also count as near-duplicates, so only one is kept. Null ids sort last.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains at least 80% of a whole benchmark item.

    Null texts and texts with no words never match. Duplicate rows are kept or dropped together.
    """
    originals_df, benchmark_df = (
        queries.read(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return drop_contaminated_with_originals(docs, originals_df, benchmark_df)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` (whether the ids decode back to the text).

    Null or empty text has no tokens. Duplicate rows are each encoded, invalid UTF-8 falls back to byte tokens,
    and other columns are dropped.
    """
    encoded_df = queries.load_tokenizer().encode(
        docs.select("doc_id", "text"), verify=True
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("sentence_pieces", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
