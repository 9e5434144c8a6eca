"""Prepare training tokens from raw documents: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages but
the last return the retained documents with their columns unchanged. Nulls and extra columns of any name pass
through. Null text is treated as empty, long texts are not truncated, deduplication keeps one of each set of
duplicate rows, and empty input produces empty output.

Run as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, the job persists each stage's output and is resumable.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundmix.llm.decontamination import drop_contaminated
from fundmix.llm.exact_dedup import DigestIndex
from fundmix.llm.keepers import apply_dedup_decisions
from fundmix.llm.near_dedup import find_near_duplicates
from fundmix.llm.queries import tokenize_documents, toxicity_model
from fundmix.llm.stages import run_stages
from fundmix.llm.tables import read_table, read_texts
from fundmix.llm.toxicity import drop_toxic
from fundmix.session import get_session
from fundmix.storage.scratch import Saved, new_scratch_path, self_cleaning


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    with DigestIndex(spark, new_scratch_path(spark, "digests")) as index:
        return apply_dedup_decisions(docs, index.add(docs, "documents"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles and keep the smallest id in each cluster."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and of the decoded text."""
    return tokenize_documents(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("bpe", as_tokens),
]


@self_cleaning
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    docs, checkpoint = read_texts(spark, sf_dir), None
    for _, stage in STAGES[:-1]:
        filtered_docs = stage(spark, docs, sf_dir)
        checkpoint = (
            checkpoint.replaced_by(filtered_docs)
            if checkpoint
            else Saved(filtered_docs)
        )
        docs = checkpoint.rows
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run any unfinished stages and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for the results; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    for stage in run_stages(get_session(), STAGES, args.data_dir, args.output):
        print(stage.name, stage.rows, stage.path, sep="\t")


if __name__ == "__main__":
    main()
