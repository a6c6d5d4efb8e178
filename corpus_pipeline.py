"""Turn a table of raw documents into packed training sequences, stage by stage.

Toxic documents go first, then those in no known language; of near-duplicates one stays;
passages that an earlier document holds are cut out; what is left is tokenized and packed.
``run`` writes every stage's result to the shared checkpoint folder and starts the next
stage from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm import language_id, near_duplicates, packing, repeated_passages, toxicity
from tripstats.llm.corpus import default_tokenizer, held_out, read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not mostly toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 5, 0))
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with words of a language that the corpus is labelled with."""
    return language_id.in_known_language(docs, language_id.fit_language_model(docs.where(~held_out("doc_id", 4, 2))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id.

    Rows are compared under numbers of their own, so that repeated rows and rows without
    doc_id count as copies too. The numbers are saved, as another read could deal them anew.
    """
    number = "row_number" + "_" * sum(map(len, docs.columns))
    numbered = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", number)
    first = (groups.select(F.col("doc_id").alias(number), "component_id")
             .join(numbered.select(number, "doc_id"), number)
             .groupBy("component_id").agg(F.min(order)[number].alias(number)))
    return numbered.join(first, number, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds.

    Characters that a cut leaves incomplete go too; n_chars is counted anew. Documents of
    which nothing is left are dropped. Documents without doc_id come after all others.
    """
    late = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    searched = docs.select(F.coalesce("doc_id", late).alias("doc_id"), "text", others.alias("others"), F.col("text").isNull().alias("no_text"))
    cleaned = repeated_passages.remove_repeated_passages(searched, carry=("others", "no_text"), whole_characters=True)
    text = F.when(~F.col("carried.no_text"), F.col("kept").cast("string"))
    texts = cleaned.where("n_bytes = 0 or length(kept) > 0").select(text.alias("text"), "carried.others.*")
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's token pieces lie in the training sequences."""
    return packing.pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
