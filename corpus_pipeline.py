"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. No stage drops a row because it contains nulls, and
every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import mixing, queries
from isotherm.llm.near_duplicates import drop_near_duplicates
from isotherm.llm.repeats import remove_repeats
from isotherm.session import build_session
from isotherm.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``data_dir`` labels. Empty texts are kept."""
    input_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = queries.toxicity_model(spark, data_dir).score(input_df)
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster and per ID. Empty texts are not clustered."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document, and update ``n_chars``.

    A document whose entire text is removed is kept with an empty string. Null text stays null.
    """
    df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        is_modified = F.size("removed_spans") > 0
        n_chars = F.when(is_modified, F.char_length("kept_text")).otherwise(
            F.col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        remove_repeats(df, min_length=50)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two rows per document.

    A null source is treated as its own source, and null text has a word count of zero.
    """
    input_df = docs.select("doc_id", "source", F.struct("*").alias("row"))
    size = mixing.word_count(F.col("row.text"))
    quality = mixing.prose_quality(F.col("row.text"))
    mixed_df = mixing.mix_sources(
        input_df,
        queries.source_weights(docs),
        size,
        quality,
        queries.MIX_VOLUME,
        queries.MAX_EPOCHS,
    )
    return mixing.explode_copies(mixed_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each document's chunks into 1024-token sequences. Null text is treated as empty."""
    return queries.packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet table for the places of all pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
