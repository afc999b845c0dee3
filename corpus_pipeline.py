"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote. Null and empty texts have no words, so the quality rules
drop them. Rows with a null id are nobody's duplicates; of rows that share an id, the near-duplicate stage
keeps one. Empty tables pass through every stage, and columns that a stage doesn't use keep their values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fareway.llm import curve_packing, host_rules, near_duplicates, pairwise_quality, queries, surrogates
from fareway.session import work_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the pairwise quality model, learned from the labels, puts above its threshold."""
    model = pairwise_quality.fit_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(pairwise_quality.quality_score(docs["text"], model) >= 0.5)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, and whose source passes them as a whole."""
    return host_rules.keep_good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, similar documents side by side."""
    return curve_packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("quality rules", keep_rule_abiding),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the checkpoint folder."""
    folder = work_path(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
