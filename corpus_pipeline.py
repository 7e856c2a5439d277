"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before has written, and the folder
of the tables; it returns the documents that stay, in their own columns. The last stage returns
packed pieces. Between stages the documents are written and read again, so a stage that fails
can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import bpe, jobs, near_duplicates, packing, personal_data, quality_classifier, quality_rules
from transitlens.llm.staging import staged


def _bundled(docs: DataFrame) -> Column:
    """All columns of a document as one, so that no column added beside it can clash with them."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("document")


def follow_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; null and empty texts have no words and fail."""
    rows = docs.select(_bundled(docs), "text", "lang")
    return quality_rules.rate(rows).where("kept").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted ones.

    Rows that share an id go only if all of them are rejected; rows without an id stay.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    verdicts = quality_classifier.classify(docs, labels).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return docs.join(verdicts.where("not kept"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates; null and empty texts are one class."""
    # Written once, because a second reading may split the files otherwise and number other rows.
    rows = staged(docs.select(_bundled(docs), F.monotonically_increasing_id().alias("row")), "numbered")
    others = near_duplicates.near_duplicates(rows, F.col("row"), F.col("document.text")).where("not is_first")
    return rows.join(others.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets; null texts stay null.

    The length in ``n_chars`` follows the text if there is such a column.
    """
    field = personal_data.learn(docs, F.col("text"))
    text = personal_data.redact(F.coalesce("text", F.lit("")), personal_data.find(F.col("text"), field))
    redacted = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences; a null or empty text is only its closing token."""
    return packing.pack(docs, F.col("doc_id"), F.col("text"), jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_OF_TEXT)


STAGES = [
    ("quality_rules", follow_rules),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Documents with the tokens of their text in ``report_tokens``; only texts that changed are encoded again.

    ``report_digest`` tells whether a text is the one that was counted before.
    """
    digest, text = F.sha2(F.coalesce("text", F.lit("")), 256), F.col("text")
    known = F.lit(0).cast("long")
    if "report_digest" in docs.columns:
        same = F.col("report_digest") == digest
        text, known = F.when(~same, text), F.when(same, F.col("report_tokens")).otherwise(known)
    counted = bpe.token_count(bpe.encode(text, jobs.tokenizer_file("word_bpe_49k.json")))
    return docs.withColumns({"report_tokens": known + counted, "report_digest": digest})


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and rejected share per language and source, before and after each filtering stage.

    ``rejected_share`` is the share of the group's documents that the stage removed; it is null for
    the input and where the stage got none. Stages keep all columns, so token counts travel with
    their documents.
    """
    docs = staged(with_token_counts(jobs.documents(spark, folder)), "input")
    names, counts = ["input", *(name for name, _ in STAGES[:-1])], None
    for place, name in enumerate(names):
        if place:
            docs = STAGES[place - 1][1](spark, docs, folder)
            docs = staged(with_token_counts(docs) if name == "personal_data" else docs, name)
        sizes = docs.select("lang", "source", F.col("report_tokens").alias("tokens")).groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))
        sizes = staged(sizes.withColumn("place", F.lit(place)), "stage-sizes")
        counts = sizes if counts is None else counts.unionByName(sizes)
    at = lambda place, what: F.coalesce(F.sum(F.when(F.col("place") == place, F.col(what))), F.lit(0))
    stages = F.array(*[F.struct(F.lit(place).alias("place"), F.lit(name).alias("stage"), at(place, "documents").alias("documents"),
                                at(place, "tokens").alias("tokens"), at(place - 1, "documents").alias("before"))
                       for place, name in enumerate(names)])
    rows = counts.groupBy("lang", "source").agg(stages.alias("stages")).select("lang", "source", F.inline("stages"))
    share = F.when(F.col("before") > 0, 1 - F.col("documents") / F.col("before"))
    return rows.select("lang", "source", "place", "stage", "documents", "tokens", share.alias("rejected_share"))
