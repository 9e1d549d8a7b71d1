"""The operators over the tables below a root folder: f(spark, root) returns a DataFrame.

The parameters here are those of production. `documents` has doc_id and text, `labels` doc_id and toxic,
`benchmark` item_id and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm import (
    bitplanes,
    decontaminate,
    language_model,
    lexical,
    licenses,
    lines,
    neardup,
    negatives,
    packing,
    pii,
    quality,
    repeats,
    toxicity,
)
from bosun.llm.words import remainder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that has seen two thirds of the labels.

    Documents with a crc32 of the id that leaves 1 modulo 3 are held out from training, to measure the model on.
    """
    docs = table(spark, root, "documents")
    model = toxicity.train(docs, table(spark, root, "labels").where(remainder(F.col("doc_id"), 3) != 1))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048, with a checksum of each piece's ids."""
    pieces = packing.packed_pieces(table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the strict policy."""
    ledger = quality.rule_ledger(table(spark, root, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
        quality.passes(quality.POLICIES["strict-1"]).alias("kept"),
        "failed",
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain finds, and the places of all finds."""
    found = pii.personal_data(table(spark, root, "documents"))
    plain = F.filter("spans", lambda x: ~x["disguised"])

    def text(spans):
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))

    def count(kind: str):
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(text(plain), 256).alias("base_sha256"), text("spans").alias("spans"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens as read back from the bit-plane files: place, count and checksum."""
    files = bitplanes.write_token_files(table(spark, root, "documents"))
    read = packing.with_start(bitplanes.read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of test items, and which items those are."""
    found = decontaminate.benchmark_spans(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.col("items").cast("array<string>")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents at 85 % of five-word shingles; the smallest id of each group is kept."""
    found = neardup.near_duplicates(table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by word counts and by the suffix tree, learned from six sevenths of the documents.

    Documents with a crc32 of the id that leaves 2 modulo 7 are held out from training.
    """
    docs = table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 7) == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document in passages of 35 words that occur more than once, and a digest of what is left."""
    found = repeats.repeats(table(spark, root, "documents"))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), "kept_sha256")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return licenses.license_notices(table(spark, root, "documents"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten documents or more hold: how many went, and a digest of what is left."""
    found = lines.without_common_lines(table(spark, root, "documents"), min_docs=10, min_chars=1)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each test item's words best."""
    return lexical.search(lexical.index(table(spark, root, "documents")), table(spark, root, "benchmark"), top=50)


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Ten hard negatives for the five best positives of every hundredth vector.

    Every seventh vector gets the next label, so that some close neighbours count as negatives.
    """
    vectors = table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
