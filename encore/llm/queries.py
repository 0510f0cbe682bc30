"""Ready-made jobs over a folder of tables: each applies one operator to a whole table and
returns a row per document, page or conversation with digests of what the operator made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import benchmark_overlap, byte_bpe, chat_format, merkle_manifest, near_duplicates, periodic_runs, piece_bpe, secret_scan, string_toxicity, url_reputation, web_archives, window_lm
from encore.session import ensure_checkpoint_dir, new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded ids of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = byte_bpe.encode(spark, docs, rank_file(), decoded=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the smallest id that it reaches over near-duplicate links."""
    found = near_duplicates.groups(spark, table(spark, folder, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and which items they are from."""
    docs, items = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    found = benchmark_overlap.overlaps(spark, docs, items, window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


#: Documents, in expectation, from which the character models of the secret scan learn.
SECRET_SAMPLE = 5_000


def secret_ratios(spark: SparkSession, docs: DataFrame):
    """Character models from about ``SECRET_SAMPLE`` documents, chosen by a hash of their ids."""
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < SECRET_SAMPLE)
    return secret_scan.train(secret_scan.labelled_tokens(spark, chosen))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by rule, and where they are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan(spark, docs, secret_ratios(spark, docs))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{}')) AS bigint)"
    return found.select("doc_id", *(F.expr(count.format(k)).alias(f"n_{k}") for k in secret_scan.KINDS[:3]),
                        F.sha2(F.expr(listed.format("filter(secrets, s -> s.kind != 'random')")), 256).alias("base_sha256"),
                        F.expr(listed.format("secrets")).alias("spans"))


def held_out() -> Column:
    """One document in five, by a checksum of its id: it never teaches the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> string_toxicity.Model:
    """A model from about ``string_toxicity.SAMPLE`` labelled documents that aren't held out."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, usable.count()))) < string_toxicity.SAMPLE)
    return string_toxicity.train(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has seen none of the held-out ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = string_toxicity.score(spark, docs, toxicity_model(spark, docs, table(spark, folder, "labels")), out="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_digests(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Every conversation formatted, encoded and read back: digests of its turns and of the text under loss."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = chat_format.read_back(spark, chat_format.format_conversations(spark, turns, file))
    joined = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


#: What is settled before any reputation counts: (verdict, host, path).
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page, by rule or by its host's share of pages labelled as good. A page with
    several labels is good only if all of them say so."""
    labels = table(spark, folder, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(F.min("quality").alias("good"))
    pages = table(spark, folder, "pages").select("page_id", "url").join(labels, "page_id", "left")
    return url_reputation.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives in the shared folder and read back, payloads by digest."""
    written = web_archives.write_packages(spark, table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    whole = F.col("record_type") == "response"
    return web_archives.read_packages(spark, written).select(
        "page_id", F.when(whole, F.octet_length("payload")).otherwise(F.col("stated_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("stated_digest")).alias("payload_digest"), "record_type", "refers_to")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, word by word, under a network learned from the corpus itself."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    reader = window_lm.read_counts(spark, docs)
    coded = window_lm.encode(spark, docs, reader).drop("text").checkpoint()
    scored = window_lm.score(spark, coded, reader, window_lm.train(spark, coded))
    return scored.select("doc_id", "n_tokens", "log_likelihood", (F.col("log_likelihood") / F.greatest("n_tokens", F.lit(1))).alias("per_token"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document, by a SentencePiece model."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = piece_bpe.encode(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), decoded=True)
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Runs of repeating words in every document: their number, the one that repeats most often, and
    digests of all runs and of the text without repetitions."""
    found = periodic_runs.collapse(spark, docs.select("doc_id", "text"))
    more = "r.length * best.period > best.length * r.period"
    most = F.expr(f"aggregate(runs, runs[0], (best, r) -> if({more}, r, best))")  # an empty array has no runs[0]: null
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def manifest_checks(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's place in a Merkle tree by source, and whether ``received``, the text as it
    came back from elsewhere, still leads to the root."""
    def hashed(text: str) -> Column:
        return merkle_manifest.leaf(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select("doc_id", "source", hashed("text").alias("leaf"), hashed("received").alias("received_leaf"))
    path = F.col("path")
    return merkle_manifest.manifest(leaves, "source", "doc_id", "leaf", ["doc_id", "leaf", "received_leaf"]) \
        .withColumn("folded_root", merkle_manifest.folded(F.col("received_leaf"), path)) \
        .select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(path).alias("proof_sha256"),
                "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
