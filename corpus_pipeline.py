"""From raw documents to packed training sequences.

Each stage keeps the documents' columns as they are, whatever their names, and
defines what happens with odd rows. Toxic documents and those without a recognisable language go, one document of
each group of near-duplicates stays, sources are mixed to their target weights,
and the result is packed into sequences. Every stage reads what the one before
has stored, so a failed stage is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.llm.common import store
from cardiolake.llm.language import UNDETERMINED, identify_language, learn_profiles
from cardiolake.llm.mixing import mix_sources, mixed_documents
from cardiolake.llm.near_duplicates import one_of_each_group
from cardiolake.llm.packing import pack_documents
from cardiolake.llm.queries import SEQUENCE, tokenizer_definition
from cardiolake.llm.toxicity import learn_toxicity, score_toxicity
from cardiolake.sources.tables import read_table

#: Likeness to the nearest language below which a text counts as none; clean texts lie well above.
LEAST_LIKENESS = 0.3


def whole_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """Each document as one column `row`, beside the columns an operator needs: what it adds then replaces none."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *needed)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop those that are likelier toxic than not.

    Null and empty texts have no words to judge and stay unless most labelled
    documents are toxic. Equal texts share their fate; repeated rows all stay or all go.
    """
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(whole_rows(docs, "text"), model).where("predicted = 0").select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts among them, and those unlike every language of the labelled documents.

    Equal texts share their fate. A null `lang` teaches nothing, and decides nothing about its document.
    """
    known = identify_language(whole_rows(docs, "text"), learn_profiles(docs))
    return known.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LIKENESS)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document by `doc_id` of each group of near-duplicates, also where none has a `doc_id`.

    Repeated rows are copies like any other. Texts shorter than five words count as copies only if they are equal.
    """
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources' shares, documents as often as the mix uses them, in the shuffled order of its shards.

    A null `source` is a source of its own, the last. Documents without words have no share in any mix.
    """
    drawn = mixed_documents(mix_sources(whole_rows(docs, "doc_id", "text", "source")))
    return drawn.repartition("shard", "buffer").sortWithinPartitions("shard", "buffer", "order").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences; a null or empty text is a closing token alone."""
    return pack_documents(docs, tokenizer_definition(), SEQUENCE)


STAGES = [("toxicity", drop_toxic), ("language", drop_unknown_language), ("near duplicates", drop_near_duplicates),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data root; returns the placed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
