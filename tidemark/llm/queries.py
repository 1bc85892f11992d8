"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint, new_checkpoint_path
from tidemark.llm.clustering import cluster_embeddings
from tidemark.llm.decontamination import flag_contaminated
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.filter_audit import QualityFilters, audit_filters, with_labels
from tidemark.llm.inputs import read_corpus
from tidemark.llm.language_model import train_suffix_tree
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packed_sequences import (
    pack_sequences,
    read_sequences,
    write_sequences,
)
from tidemark.llm.rows import text
from tidemark.llm.sharding import assign_shards, shard_of
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.substring_dedup import remove_repeated_substrings
from tidemark.llm.tokens import Vocabulary, count_tokens
from tidemark.llm.toxicity import SeverityModel, collect_examples
from tidemark.llm.url_filter import Rule, train_url_model
from tidemark.llm.variable_packing import pack_variable, sequence_costs

FOLDS, HELD_OUT_FOLD = 7, 2
# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16
# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_SPACING = 20
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of 4-word shingles, within Hamming distance 4."""
    return near_duplicates(read_corpus(spark, data_dir), shingle=4, distance=4)


def classify_urls(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame
) -> DataFrame:
    """Classify each page's URL by a matching rule, falling back to a tree-based model.

    The model is trained on ``labelled_df``, which has ``url`` and ``blocked`` columns.
    """
    return train_url_model(labelled_df).judge(
        read_corpus(spark, data_dir, "pages"), URL_RULES
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_substrings(read_corpus(spark, data_dir), window=35)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Pack the documents into sequences of 2,048 token ids, write them and read them back."""
    output = output or new_checkpoint_path(spark, "token-ids")
    sequences = pack_sequences(
        read_corpus(spark, data_dir), Vocabulary.load(rank_file), 2048
    )
    write_sequences(sequences, output)
    return read_sequences(spark, output)


def jump_hash_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling to ``shards + 1``."""
    records_df = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text()).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        checkpoint(records_df), shards, tie_breakers=("size", "text_crc32")
    )
    return sharded_df.select(
        *records_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds.

    The holdout split uses a checksum of the id. Documents with a null id are never held out.
    """
    documents_df = read_corpus(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = train_suffix_tree(documents_df, learn_from=~is_held_out)
    return model.score().select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity on a scale of 0 (clean), 1 (mild) and 2 (severe).

    The labels are binary, so only the clean/toxic threshold is learned from ground truth. Mild and
    severe are derived by splitting the toxic examples in half by their number of abusive terms.
    """
    return train_severity_model(spark, data_dir).score(read_corpus(spark, data_dir))


def variable_best_fit_packing(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return a plan for packing each document's tokens into sequences of 512 to 8,192 tokens."""
    return build_packing_plan(read_corpus(spark, data_dir), rank_file)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with identical text, ignoring ASCII case."""
    return exact_duplicates(
        read_corpus(spark, data_dir), keep="largest", ignore_case=True
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark_df)


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language at each step of all 120 permutations of five quality filters."""
    failures_df = QualityFilters().failures(read_corpus(spark, data_dir), part="lang")
    return audit_filters(
        with_labels(failures_df, read_corpus(spark, data_dir, "labels")),
        {name: F.col(name) for name in "ABCDE"},
        F.col("part"),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 16 clusters in three iterations and add each centroid's digest."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    centroids, clustered_df = cluster_embeddings(
        embeddings_df, clusters=16, iterations=3, scale=64
    )
    digests = F.lit(centroids.digests()).cast("array<string>")
    return clustered_df.withColumn("centroid_sha256", digests[F.col("cluster")])


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, querying every twentieth id."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return nearest_neighbours(embeddings_df, queries_df, k=20)


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a three-level severity model on the documents that have binary toxicity labels."""
    labels_df = read_corpus(spark, data_dir, "labels")
    examples = collect_examples(read_corpus(spark, data_dir), labels_df, grade="toxic")
    return SeverityModel.fit(examples.split_top_grade())


def build_packing_plan(
    documents_df: DataFrame, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens and pack them into sequences of the default lengths."""
    return pack_variable(
        count_tokens(documents_df, Vocabulary.load(rank_file)), sequence_costs()
    )
