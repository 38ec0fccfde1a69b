"""Build packed training sequences from raw documents.

    python corpus_pipeline.py --data tables/ --output corpus/

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. See the docstring of each stage's operator for how it handles nulls, empty or very long
texts, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.corpus import read_table
from quarterbook.llm.jaccard_join import drop_near_duplicates
from quarterbook.llm.language_id import train_language_identifier
from quarterbook.llm.mixing import mix_sources
from quarterbook.llm.packing import assemble_sequences, pack_documents
from quarterbook.llm.queries import SOURCE_WEIGHTS
from quarterbook.llm.repeats import remove_repeats
from quarterbook.session import build_session
from quarterbook.sinks.outputs import Outputs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or where no trained language has a probability above 0.5."""
    return train_language_identifier(docs).keep_recognised(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 50 or more words and drop any documents left blank."""
    return remove_repeats(docs, window=50, unit="words")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, preserving its ID, to match the target source weights."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2048 16-bit token IDs, one per row, each preserving the source mix."""
    return assemble_sequences(pack_documents(docs, id_bytes=2))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet under ``output``."""
    docs = read_table(spark, sf_dir, "documents")
    outputs = Outputs(spark, output, "corpus")
    for name, stage in STAGES:
        docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    arguments = parser.parse_args()
    print(f"{run(build_session(), arguments.data, arguments.output).count()} sequences")
