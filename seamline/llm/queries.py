"""Predefined queries that run the corpus operators on a directory of ``<name>.parquet`` tables.

Where an operator's output is as large as the corpus, the query returns digests of it. Vocabulary files are
loaded from the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.cluster import paths
from seamline.cluster.scratch import get_checkpoint_dir
from seamline.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    licenses,
    packing,
    quality,
    sharding,
    token_counts,
    urls,
)
from seamline.llm.frames import stored
from seamline.llm.license_notices import generate_notice_examples
from seamline.llm.merging import TOKEN_ID
from seamline.llm.parity_sketch import SimilarityConfig
from seamline.llm.vocabulary import Vocabulary, tokenizer_file
from seamline.sources.literals import create_literal_df

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 64
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, percent=90)
URL_RULES = [
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. The table may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, Vocabulary.load(tokenizer_file(WORD_VOCABULARY)), CONTEXT_TOKENS
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset assigned to each document piece, with a checksum of its token ids."""
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))
    pieces = packing.tokenize_and_split(docs, vocabulary, EOS_TOKEN_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(packing.with_checksums(pieces), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and host verdict."""
    return quality.evaluate_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document, using a model trained on the built-in notices."""
    model = licenses.train_license_model(generate_notice_examples(spark))
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"), model)
    return scanned.select("doc_id", "licenses", "findings")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards under the checkpoint directory, and list the contents of each shard."""
    output_dir = paths.create_temp_folder(spark, get_checkpoint_dir(spark), "shards")
    table = sharding.ShardTable.fill(sharding.generate_shard_names(NUM_SHARDS))
    shards = sharding.write_shards(
        read_table(spark, data_dir, "documents"), table, f"{output_dir}/documents"
    )
    return shards.select(
        "doc_id", "slot", "shard", F.sha2("text", 256).alias("text_sha256")
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))
    encoded = bpe.encode(
        docs, vocabulary, bpe.compile_lexicon(docs, vocabulary), packed=True
    )
    digests = bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return stored(digests)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page. URLs that match a rule serve as training data for classifying the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_literal_df(spark, URL_RULES, urls.RULE_SCHEMA)
    return urls.classify_urls(
        pages, rules, urls.train_url_model(urls.apply_rules(pages, rules))
    ).drop("url")
