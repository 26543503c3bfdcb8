"""Queries that run each corpus operator on the full tables in a data directory, given `(spark, data_dir)`.

The directory contains `documents`, `labels`, `embeddings`, `pages` and `conversations`. Both classifiers hold out
a quarter of the documents so that they can be evaluated on unseen text.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import quality
from tonearm.llm.arrays import Ragged
from tonearm.llm.chats import format_chats
from tonearm.llm.chunked_bpe import ByteVocabulary, encode_documents
from tonearm.llm.embedding_dedup import find_near_duplicate_vectors
from tonearm.llm.language import LanguageProfiles
from tonearm.llm.mixing import plan_mix, cyclic_weights
from tonearm.llm.multi_index import MultiIndex
from tonearm.llm.pages.extractor import MainTextExtractor
from tonearm.llm.pages.training_pages import derive_labelled_pages
from tonearm.llm.simhash import find_near_duplicate_groups
from tonearm.llm.token_files import read_token_files, write_token_files
from tonearm.llm.word_encoder import resolve_tokenizer_path
from tonearm.sources.parquet import read_repartitioned, read_table
from tonearm.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_STEP = 20
NEIGHBOUR_COUNT = 20

# Keep batches small: token ids take more memory than their text, and both the JVM and the Python worker hold a copy.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ENCODING_BATCH_BYTES = 4 << 20


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles on `docs`, excluding the holdout set."""
    return LanguageProfiles.fit(docs.filter(~is_held_out()))


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on `docs` using the labels in `data_dir`, excluding the holdout set."""
    return quality.QualityModel.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's byte-level `token_ids`, token count, and SHA-256 digests of the ids and decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, and text as UTF-8. Sets a small Arrow batch size
    limit on the session unless one is already configured.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, ENCODING_BATCH_BYTES)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    vocabulary = ByteVocabulary(path)

    # This UDF is the only consumer of the ids, so it runs in the same Python worker as the encoder.
    @F.arrow_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    )
    def audit_tokens(id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        id_digests = [
            hashlib.sha256(item.astype("<u4")).hexdigest() for item in ids.items()
        ]
        text_digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in vocabulary.to_texts(id_lists)
        ]
        field_names = ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
        return pa.StructArray.from_arrays(
            [ids.sizes, id_digests, text_digests, id_lists], field_names
        )

    encoded = encode_documents(docs, path)
    return encoded.select("doc_id", audit_tokens("token_ids").alias("audit")).select(
        "doc_id", "audit.*"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the multi-index for the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOUR_COUNT
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its cosine similarity to that language's prototype."""
    docs = read_repartitioned(spark, data_dir, "documents")
    prediction = fit_language_profiles(docs).identify("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant turn spans, dropping any that are a snapshot of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and read back each one's start offset, token count and CRC-32 of its ids."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, path, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded text."""
    return encode_and_decode(read_repartitioned(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a threshold of 0.7."""
    model = fit_quality_model(read_table(spark, data_dir, "documents"), data_dir)
    docs = read_repartitioned(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings per label at a cosine similarity of 0.93, and flag one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a CRF trained on labelled examples derived from a sample of the pages."""
    extractor = MainTextExtractor.fit(
        derive_labelled_pages(read_table(spark, data_dir, "pages"))
    )
    texts = read_repartitioned(spark, data_dir, "pages").select(
        "page_id", "url", extractor.main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its near-duplicate group at Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
