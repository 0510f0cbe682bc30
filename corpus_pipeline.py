"""From crawled documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all that the one before it kept, and
returns a DataFrame; ``folder`` holds the tables that stages learn from or compare with. All
but the last return the columns of ``documents``, extra ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import benchmark_overlap, byte_bpe, near_duplicates, queries, secret_scan, string_toxicity
from encore.session import new_run_dir


def _apart(docs: DataFrame) -> DataFrame:
    """Texts beside one column with the rest of a row, where no name can clash with new columns."""
    return docs.select(F.struct(F.lit(0), *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")


def _whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are toxic by a model of the labelled ones. Empty texts stay."""
    model = queries.toxicity_model(spark, docs, queries.table(spark, folder, "labels"))
    return _whole(string_toxicity.score(spark, _apart(docs), model).where("toxicity < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints are linked."""
    return near_duplicates.drop_near_duplicates(spark, docs, words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in benchmark passages."""
    found = benchmark_overlap.overlaps(spark, _apart(docs), queries.table(spark, folder, "benchmark"), window=13)
    return _whole(found.where(~benchmark_overlap.contaminated(0.05)), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark, and bring ``n_chars`` up to date where a text changed."""
    found = secret_scan.scan(spark, _apart(docs), queries.secret_ratios(spark, docs))
    clean = _whole(secret_scan.redact(found), docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit numbers) with their count.

    The ids are decoded again, and the job fails if any text doesn't come back whole.
    """
    coded = byte_bpe.encode(spark, docs, queries.rank_file(), decoded=True)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    ids = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("a text didn't survive its encoding")))
    return coded.select("doc_id", ids.alias("token_ids"), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each one's result stored in the shared folder."""
    docs, to = queries.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{place}")
        docs = spark.read.parquet(f"{to}/{place}")
    return docs
