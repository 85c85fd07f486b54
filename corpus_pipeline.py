"""From raw documents to packed training sequences, in four stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. Its output is written to Parquet and read back as the next stage's ``docs``, so losing an
executor never causes more than one stage to be recomputed.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cairnway.llm import (
    MixingTarget,
    SourceMixer,
    drop_near_duplicates,
    fit_quality_model,
    keep_good_documents,
)
from cairnway.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, packing_report
from cairnway.plans.tables import load
from cairnway.session import build_session, new_scratch_path
from cairnway.sources.parquet import write_atomically

# Balance the sources as far as an 80% token budget allows, without reintroducing duplicates.
MIXTURE = MixingTarget(entropy=1.0, max_repeats=1.0, budget=0.8)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and use it to filter ``docs``."""
    return keep_good_documents(
        docs, fit_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to match their temperature-scaled weights."""
    return SourceMixer(MIXTURE).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences; return one row per chunk with its position and IDs."""
    return packing_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing under ``output_dir``; return the final result."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_atomically(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("cairnway corpus"), arguments.tables, arguments.output).show()
