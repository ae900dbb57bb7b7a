"""The operators applied to whole tables, each as ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import (
    bpe,
    chat,
    conversation_trie,
    credentials,
    decontaminate,
    licenses,
    near_duplicates,
    periodic_runs,
    pieces,
    repetition,
    substring_duplicates,
    token_files,
    weak_quality,
)
from shopstar.sources.warehouse import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document. ``score`` is the best cover of
    a template, 1 where a fixed phrase stands."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "spans").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"),
        "spans",
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and quality verdict for each document."""
    return repetition.repetition_report(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = decontaminate.covered_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        decontaminate.items_digest().alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files and read back from them. The end
    id is 2."""
    tokenizer = bpe.tokenizer_from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = run_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer, end_id=2)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secret candidates in each document, with those that look live."""
    found = credentials.scan_secrets(_table(spark, folder, "documents"))
    base = [p.kind for p in credentials.BASE]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(credentials.span_digest(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        credentials.span_digest(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by the rank file and decoded again."""
    tokenizer = bpe.tokenizer_from_ranks(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), near_duplicates.Forest(shingle=2))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 20 words that occur earlier."""
    found = substring_duplicates.remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being good text for each document, and whether it is kept."""
    return weak_quality.score_quality(_table(spark, folder, "documents"), labels=_table(spark, folder, "labels"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Conversations stored as a row per turn (conv_id, turn, role, text),
    formatted and read back."""
    fields = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    records = turns.select("conv_id", "turn", F.to_json(fields, {"ignoreNullFields": "false"}).alias("record"))
    return chat.read_back(chat.format_conversations(chat.canonical_turns(records)))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by a SentencePiece model, with its end id, and decoded."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(_table(spark, folder, "documents"), model)
    return pieces.decode_ids(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_digest(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document, the one that repeats most often, and a
    digest of the words that stay."""
    found = periodic_runs.find_runs(docs)
    none = F.expr("cast(null as struct<start:long,length:long,period:long>)")
    oftener = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", none, lambda best, run: F.when(oftener(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select("doc_id", "runs", "text", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, a row per node."""
    nodes = conversation_trie.conversation_trie(turns, conversations)
    as_long = [F.col(c).cast("long").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")]
    return nodes.select(*as_long, F.col("saved").alias("saved_tokens"), "ends_sha256")
