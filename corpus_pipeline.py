"""Corpus preprocessing pipeline: quality and language filtering, near-deduplication, source mixing, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the
data directory. All stages except the last return rows of `docs` with the schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from tonearm.llm import queries
from tonearm.llm.mixing import mix_documents, cyclic_weights
from tonearm.llm.simhash import drop_near_duplicates
from tonearm.sources.parquet import read_table
from tonearm.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and keep documents that score at least 0.7."""
    return queries.fit_quality_model(docs, sf_dir).keep_good(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the language labels in `docs`."""
    return queries.fit_language_profiles(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to match cyclic weights of 1, 2, 3. Copies keep their `doc_id`."""
    return mix_documents(docs, cyclic_weights(queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the byte-level token ids of each row, with digests of the ids and of the decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
