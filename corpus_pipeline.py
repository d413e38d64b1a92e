"""From raw documents to training sequences: the stages in order, each written
before the next one starts, so that a lost executor never costs a finished stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm import language, line_dedup, mixing, near_dedup, packing
from millguard.llm.storage import keep, read
from millguard.session import ship_package


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns but the text in ``_others``, where no operator's results can replace them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def brought_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the text of ``rows``."""
    return rows.select(*["text" if c == "text" else F.col("_others").getField(c).alias(c) for c in docs.columns])


def each_once(docs: DataFrame) -> DataFrame:
    """One row for each doc_id. Texts are only shuffled if an id repeats."""
    return docs if docs.groupBy("doc_id").count().where("count > 1").isEmpty() else docs.dropDuplicates(["doc_id"])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows, documents without a letter and those that no language clearly wins."""
    docs = each_once(docs)
    model = language.fit(docs.where(~language.held_out()))
    found = language.identify(set_aside(docs), model)
    return brought_back(found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that an earlier line repeats, and documents that had no other lines."""
    cleaned = line_dedup.remove_lines(set_aside(docs), line_dedup.repeated_lines(docs))
    left = brought_back(cleaned.where("n_removed = 0 or text <> ''"), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    kept = near_dedup.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = mixing.mixed_documents(docs).where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("_copies"))
    repeated = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of whole power-of-two lengths."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    ship_package(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
