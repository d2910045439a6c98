"""Turn raw documents into training sequences: filter by language, deduplicate, cut repeated spans, mask secrets, pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous one. All but the last preserve
the input columns, updating `n_chars` where the text changed. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from tillhouse.llm import jaccard, language, packing, repeats, secret_scan
from tillhouse.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from tillhouse.llm.language_model import fit_language_model
from tillhouse.llm.steps import settle, flatten_struct
from tillhouse.llm.words import get_vocabulary_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language learned from the `lang` labels, including those with null or empty text.

    Remaining rows have `lang` set to the detected language. If there are no labels to train on, all rows are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    identified_df = language.identify_languages(
        _wrap_rows_in_struct(docs, "text", "source"), model, host="source"
    )
    return flatten_struct(
        identified_df.filter("kept"), "row", {"lang": col("language")}
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that still occurs more than once. Drop documents whose entire text is removed."""
    deduplicated_df = repeats.remove_repeated_spans(
        _wrap_rows_in_struct(docs, "doc_id", "text")
    )
    remaining_df = deduplicated_df.filter(
        "NOT exists(removed_spans, span -> span.end - span.start = octet_length(text))"
    )
    text = when(isnotnull("text"), col("kept_text"))
    return flatten_struct(remaining_df, "row", {"text": text}).withColumn(
        "n_chars", _text_length()
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder. No documents are dropped."""
    masked_df = secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs))
    return masked_df.withColumn("n_chars", _text_length())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into length-bucketed sequences of up to 2,048 token ids that never cross document boundaries."""
    return packing.pack_documents(
        docs, get_vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows_in_struct(docs: DataFrame, *top_level_columns: str) -> DataFrame:
    return docs.select(struct("*").alias("row"), *top_level_columns)


def _text_length() -> Column:
    return length("text").cast("long")
