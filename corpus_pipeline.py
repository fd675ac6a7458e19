"""Turn raw documents into training sequences: quality filtering, exact and near deduplication, then packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first three
only filter rows and preserve all input columns, regardless of their names. Texts are never truncated, and an
empty input produces an empty output at every stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seamline.cluster.scratch import materialize_and_clean_up
from seamline.cluster.session import build_session
from seamline.llm.exact_dedup import drop_exact_duplicates
from seamline.llm.frames import stored, load_or_build_table
from seamline.llm.jaccard_join import drop_near_duplicates
from seamline.llm.parity_sketch import SimilarityConfig
from seamline.llm.quality import keep_good_documents
from seamline.llm.queries import packing_plan, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped. Nulls in other columns are allowed. Duplicate rows are all kept or all dropped.
    """
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ``doc_id``.

    Null and empty texts compare equal. A null ``doc_id`` sorts last, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with no words or a null ``doc_id`` never match and are kept. Identical rows collapse to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    All rows are packed, including duplicates and those with a null ``doc_id``. A null or empty text is one EOS token.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(
            partial(stage, spark, docs, sf_dir), keep=stored
        )
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage under ``output_dir`` and return all outputs keyed by stage name.

    A rerun resumes after the last completed stage, so a different input needs a different ``output_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_build_table(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return results


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where each stage's result is kept; give it again to resume"
    )
    args = parser.parse_args(argv)
    for name, result in run_with_checkpoints(
        build_session(), args.data_dir, args.output_dir
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
