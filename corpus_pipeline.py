"""From raw documents to packed training sequences.

``run(spark, folder)`` takes ``documents.parquet`` through the stages in order. Each
stage is written to the shared folder and read again, so a later failure does not
repeat it and nothing depends on the executors that computed it.

Documents are judged row by row: ids may be missing, repeated or shared by different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chiptime.llm.decontamination import drop_contaminated
from chiptime.llm.language import keep_identified, learn_dictionaries
from chiptime.llm.near_duplicates import drop_near_duplicates
from chiptime.llm.packing import pack_documents
from chiptime.llm.personal_data import mask_personal_data
from chiptime.llm.storage import new_folder, temporary_tables
from chiptime.llm.tokens import tokenizer_path
from chiptime.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs, learn_dictionaries(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest ``doc_id``, if any has one."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_identities(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identities),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_folder(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
