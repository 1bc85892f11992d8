"""Filter and deduplicate raw documents, then build a sequence packing plan for training.

Each stage consumes the output of the previous stage. Results are checkpointed to Parquet and read
back, so losing an executor only requires recomputing part of one stage.

Every stage processes full texts without truncation and returns no rows for empty input. Filtering
stages pass through all other columns, regardless of name. Reference tables may be empty, but a
missing one raises an error so that an incorrect path cannot silently disable filtering.
"""

import posixpath
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.inputs import read_corpus
from tidemark.llm.queries import build_packing_plan, train_severity_model
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Nothing is dropped if there are no labelled documents. Rows are scored independently, so
    duplicates are all kept or all dropped. Null texts are treated as empty.
    """
    return train_severity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per text.

    Null and empty texts are treated as equal. Non-null ids take precedence over null ids.
    """
    return drop_exact_duplicates(docs, keep="largest", ignore_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates.

    Texts without words form a single cluster. Non-null ids take precedence over null ids.
    """
    return drop_near_duplicates(docs, shingle=4, distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into sequences. A null or empty text is a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packing plan.

    Each stage writes to a subdirectory of ``output`` named after the stage. ``output`` defaults to
    a new path in the shared checkpoint directory. Only the columns declared in the document schema
    are read. An empty corpus produces an empty plan.
    """
    output = output or new_checkpoint_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = posixpath.join(output, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the results of the stages")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
