"""Corpus jobs: ``job(spark, data_dir) -> DataFrame`` over whole tables.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import (
    class_model,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    resampling,
    secret_scan,
    surrogates,
    toxicity,
    url_filter,
)
from procurelake.sources.staging import Stages

URL_RULES = (
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
)

#: Name parts of sites for advertising, adult content, gambling, medicine sales and spam.
SITE_MARKS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "jackpot", "lottery", "payday",
    "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = quality_rules.labelled_statistics(docs, _table(spark, data_dir, "labels"))
    judged = quality_rules.judge(docs, quality_rules.learn_decision_list(labelled))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows of 2048 tokens, with checksums."""
    docs = _table(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled: prefix rules, then the list of sites with a marked name."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    stages = Stages(spark, "urls")
    blocked = stages.store(url_filter.marked_sites(pages, SITE_MARKS))
    judged = url_filter.judge_urls(pages, URL_RULES, blocked, stages)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 3-word shingles; one of each is kept."""
    docs = _table(spark, data_dir, "documents")
    found = near_duplicates.near_duplicates(docs, Stages(spark, "near_duplicates"), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item, and how much.

    ``near_items`` lists, comma-separated, the items of which a document holds ten words
    only scattered, each at most two words before or after its place.
    """
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = decontamination.contamination(docs, benchmark, Stages(spark, "decontamination"), slack=2)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_item_ids", ",").alias("near_items"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key, Stages(spark, "surrogates"))


def _remainder(divisor: int) -> Column:
    """A stable remainder of the document id, for holding documents back from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _remainder(3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model)
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "worst_sentence", "worst_score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a class model of six sevenths of them."""
    docs, stages = _table(spark, data_dir, "documents"), Stages(spark, "class_model")
    held_out = _remainder(7) == 2
    model, vocabulary = class_model.fit(docs.where(~held_out), stages)
    return class_model.score(docs, model, vocabulary, stages).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.find_notices(spark, docs, licenses.fit(spark, docs))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = repeated_text.remove_repeats(_table(spark, data_dir, "documents"), Stages(spark, "repeats"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to resemble the benchmark texts."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return resampling.resample(docs, benchmark, Stages(spark, "resampling"), width=1)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest and the places of all of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit(docs))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    by_rule = F.filter("spans", lambda s: s["kind"] != "learned")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.array_join(F.transform(by_rule, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )
