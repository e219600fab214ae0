"""The operations of this package over the tables of a folder.

Each function takes a session and the folder, reads ``<folder>/documents.parquet`` (and
``benchmark.parquet`` where named) whole, and returns a compact account of the result,
one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiptime.llm.decontamination import find_contamination, hit_words
from chiptime.llm.filter_audit import audit_filters, failed_filters
from chiptime.llm.language import identify_languages, learn_dictionaries
from chiptime.llm.licenses import scan_licenses
from chiptime.llm.mixing import mix_sources, weights_in_turn
from chiptime.llm.near_duplicates import find_near_duplicates
from chiptime.llm.packing import pack_documents, piece_digests
from chiptime.llm.personal_data import BASE_KINDS, find_personal_data
from chiptime.llm.quality import rate_quality
from chiptime.llm.resampling import resample
from chiptime.llm.sharding import assign_shards
from chiptime.llm.storage import new_folder
from chiptime.llm.token_counts import count_tokens
from chiptime.llm.token_files import token_file_digests, write_token_files
from chiptime.llm.tokens import tokenizer_path
from chiptime.sources.tables import read_table


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens; one row per piece."""
    docs = read_table(spark, root, "documents")
    return piece_digests(pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the fixed kinds, their checksum, and all spans as text."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    return find_near_duplicates(read_table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return rate_quality(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose id has remainder 2 (checksum of the id as text, divided by four) are
    held out, so the prediction can be measured on them.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_dictionaries(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and account for every document's ids."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_file_digests(spark, path)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, of sixteen with nearly equal bytes."""
    placed = assign_shards(read_table(spark, root, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a passage of ``benchmark``, and the items they come from."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = hit_words("hits")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to ``benchmark``: weight, score and rank of every document."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighed 5, 2, 1 in turn by name, takes from every document."""
    docs = read_table(spark, root, "documents")
    mixture = mix_sources(docs, weights_in_turn(docs, (5, 2, 1)))
    taken = mixture.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    found = mixture.documents.join(taken, "row", "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def text_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each order, by language, with the good and toxic documents among it."""
    return audit_filters(failed_filters(read_table(spark, root, "documents")), read_table(spark, root, "labels"))
