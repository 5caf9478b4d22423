"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.decontamination import decontaminate
from jobmart.llm.jaccard_join import drop_near_duplicates
from jobmart.llm.packing import packed_sequences, pieces
from jobmart.llm.personal_data import mask_personal_data, trusted_patterns
from jobmart.llm.quality import fit_quality, keep_quality
from jobmart.llm.tables import read_table
from jobmart.llm.token_ids import tokenizer_file
from jobmart.session import new_work_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data in the texts."""
    return mask_personal_data(docs, trusted_patterns(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids into training sequences."""
    return packed_sequences(pieces(docs, tokenizer_file(spark, "byte_bpe_50k.json"), with_ids=True))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to all documents; each result is written to the
    shared work folder and read back, so a failure costs one stage."""
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{new_work_folder(spark, 'corpus')}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
