"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return the `documents` columns and drop any others, regardless of name. Every stage supports nulls in any column,
duplicate rows and empty input, and processes text of any length without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.exact_repeats import remove_repeats
from rooftree.llm.jaccard import SimilarityConfig, drop_near_duplicates
from rooftree.llm.language import UNDETERMINED, LanguageIdentifier
from rooftree.llm.packing import build_sequences, pack_pieces
from rooftree.llm.quality import clean_lines
from rooftree.llm.queries import SEQUENCE_LENGTH, tokenize_into_pieces
from rooftree.runtime import written
from rooftree.session import build_session
from rooftree.sources.data_folder import get_table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Approximate minimum size of a 50-word passage.
MIN_REPEAT_BYTES = 200


def _with_clean_text(docs: DataFrame) -> DataFrame:
    cleaned_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return docs.withColumns(cleaned_columns).select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, drop rejected documents and relabel the rest.

    A document is rejected if it matches no known language or contains no letters. If no document is labelled, only
    those without letters (including null and empty text) are dropped, and `lang` stays null. Long text is classified
    in full, ties go to the language that sorts first, and duplicate rows get the same result.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    accepted_df = LanguageIdentifier.fit(docs).identify(docs).where("not rejected")
    return accepted_df.withColumn(
        "lang", F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    ).select(DOCUMENT_COLUMNS)


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, short, repetitive or lose too much in cleaning.

    Empty text counts as short. Long text is evaluated in full, and duplicate rows get the same result.
    """
    return _with_clean_text(clean_lines(docs.select(DOCUMENT_COLUMNS)).where("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of five-word shingles, keeping the lowest ID per cluster.

    Duplicate rows are clustered too. Long text is compared in full. Null and empty text never matches.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SimilarityConfig(n=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long passage that occurs more than once, and drop documents that are left blank.

    This also drops null and empty text, and duplicate rows that are long enough. Long text is searched in full.
    """
    deduped_df = remove_repeats(docs.select(DOCUMENT_COLUMNS), MIN_REPEAT_BYTES)
    return _with_clean_text(deduped_df.where(F.col("clean_text").rlike(r"\S")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return its chunks with their IDs and positions in the packed sequences.

    Null text is treated as empty. Long text is split into full-length chunks and a remainder. Duplicate rows are
    packed separately.
    """
    return pack_pieces(tokenize_into_pieces(docs), SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_clean_prose),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result in the shared directory."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for _, stage in PIPELINE_STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences, as Parquet"
    )
    args = parser.parse_args()
    build_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
