"""The text operators with production settings, each over a whole table of a data root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.llm.fingerprints import compare_with_edits
from cardiolake.llm.html_text import extract_text
from cardiolake.llm.infilling import fill_in_middle
from cardiolake.llm.language import identify_language, learn_profiles
from cardiolake.llm.manifest import manifest, row_digest
from cardiolake.llm.mixing import mix_sources
from cardiolake.llm.near_duplicates import near_duplicates
from cardiolake.llm.packing import pack_documents
from cardiolake.llm.phrase_index import find_benchmark
from cardiolake.llm.sharding import shard_by_bytes
from cardiolake.llm.toxicity import learn_toxicity, score_toxicity
from cardiolake.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from cardiolake.llm.vector_search import integer_vectors, top_k
from cardiolake.sources.tables import read_table

#: Tokens of a training sequence, and the vocabulary that documents are packed with.
SEQUENCE, VOCABULARY = 2048, "word_bpe_49k.json"
URL_RULES = [Rule(ALLOW, "org/"), Rule(BLOCK, "example.org/es/"), Rule(BLOCK, "example.org/en/1"),
             Rule(ALLOW, "com/fr/"), Rule(BLOCK, "com/de/")]


def fold(folds: int):
    """The fold of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def tokenizer_definition(folder: str | None = None) -> str:
    """The packing tokenizer's definition; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without the templates of its site."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens as pieces placed in as few training sequences as possible."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_definition(), SEQUENCE)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding, exact over all others."""
    vectors = integer_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0)


def edited_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    return compare_with_edits(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with a digest of each text."""
    sharded = shard_by_bytes(read_table(spark, root, "documents").select("doc_id", "text"))
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group and number of links of every document: five-word n-grams, similarity from 0.8 on."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", fold(5) == 0)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.drop("held_out"), labels.where(fold(5) != 0))
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents; a third of the documents is held out of the profiles."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold(3) == 1)
    profiles = learn_profiles(docs.where("not held_out"))
    return identify_language(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix with target weights for its source."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by host and path rules, or else by the look of its URL."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "ratio")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle root, subroots and proofs of all documents; about one in seven is checked with an altered length."""
    docs = read_table(spark, root, "documents")
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    claimed = F.when(altered, row_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"]))
    proven = manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], claimed=claimed)
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are in ten-word passages of the benchmark, and from which items."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, with digests of the output and of what is restored from it."""
    return fill_in_middle(read_table(spark, root, "documents"))
