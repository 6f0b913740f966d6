"""Predefined queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import (
    licenses,
    mixing,
    packing,
    repeats,
    search,
    simhash,
    tokens,
    warc,
)
from isotherm.llm.language import LanguageModel
from isotherm.llm.near_duplicates import find_near_duplicates
from isotherm.llm.toxicity import ToxicityModel
from isotherm.operators.skew import repartition_small_scan
from isotherm.sources.data_folder import read_table
from isotherm.workspace import create_scratch_dir, stored

TOXICITY_THRESHOLD = 0.7

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small scans across cores since each row is CPU-heavy."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removal of 50-byte substrings found in earlier documents."""
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, min_length=50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(4) == 2
    predicted = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a third of them."""
    labels = read_table(spark, data_dir, "labels").filter(_fold(3) != 1)
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    scored = toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", predicted, "toxic_spans"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
    )
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 on 5-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), threshold=0.85, shingle_words=5
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The ``base`` columns describe short mentions only."""
    mentions = F.filter(
        "matches", lambda match: match["template"] < len(licenses.MENTIONS)
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Return the default mixing weight for each distinct source in ``docs``."""
    sources = docs.select(F.col("source").cast("string")).distinct().collect()
    return mixing.cyclic_weights((source for (source,) in sources), SOURCE_WEIGHTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    doc_stats = stored(
        read_documents(spark, data_dir).select(
            "doc_id",
            "source",
            mixing.word_count(F.col("text")).alias("size"),
            mixing.prose_quality(F.col("text")).alias("quality"),
        )
    )
    mixed = mixing.mix_sources(
        doc_stats,
        source_weights(doc_stats),
        F.col("size"),
        F.col("quality"),
        MIX_VOLUME,
        MAX_EPOCHS,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packing_report(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = tokens.tokenize_and_split(
        docs, tokens.default_tokenizer(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_sequences(chunks, SEQUENCE_LENGTH)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing_report(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files, writing duplicates as revisit records."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    records = warc.page_records(
        read_table(spark, data_dir, "pages"), min_revisit_bytes=0
    )
    warc.write_archives(records, archive_dir)
    return warc.record_index(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and count the other documents within Hamming distance 3."""
    return simhash.count_near_duplicates(
        stored(simhash.compute_fingerprints(read_documents(spark, data_dir)))
    )


def _fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
