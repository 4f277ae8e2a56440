"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns rows with the ``documents`` schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termshift.errors import NotFound
from termshift.llm.exact_dedup import drop_exact_duplicates
from termshift.llm.mixing import mixed_documents
from termshift.llm.near_dedup import drop_near_duplicates
from termshift.llm.quality import drop_low_quality
from termshift.llm.queries import (
    SOURCE_WEIGHTS,
    build_packing_manifest,
    read_table,
    build_training_sequences,
)
from termshift.session import build_session
from termshift.sources.scratch import scope, create_scratch_folder
from termshift.sources.stored import find, write, write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the classifier co-trained on ``labels``, or with no id or no words."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null equals empty."""
    return drop_exact_duplicates(docs, fold_case=True)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity threshold 0.8).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights.

    The null source is weighted too. Documents with no words are dropped.
    """
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest, including repeated rows. Empty text yields only a separator."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet output that the next one reads.

    If ``out_dir`` is given, outputs persist there and a rerun skips completed stages. Extra columns
    pass through until packing. Empty input produces an empty manifest.
    """
    base_dir = out_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scope(spark):
            result = write_once(
                spark, f"{base_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
        docs = result.read(spark)
    return docs


def export_sequences(spark: SparkSession, out_dir: str, export_dir: str) -> None:
    """Export the token ids of the sequences planned by the run in ``out_dir`` to a new folder."""
    mixing_output = find(spark, f"{out_dir}/mixing")
    if mixing_output is None:
        raise NotFound(f"no run has finished mixing in {out_dir}")
    with scope(spark):
        write(build_training_sequences(mixing_output.read(spark)), export_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    parser.add_argument(
        "--sequences", help="a new folder for the token ids of the sequences"
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data_dir, args.out_dir)
    if args.sequences:
        export_sequences(spark, args.out_dir, args.sequences)


if __name__ == "__main__":
    main()
