"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and all but the last return the columns of the documents.
`run` writes the result of each stage to the shared folder and reads it again,
so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.llm.language import fit, keep_known_languages
from skytiles.llm.near_duplicates import near_duplicates
from skytiles.llm.packing import pack, token_pieces
from skytiles.llm.quality import quality_filter
from skytiles.llm.tokens import tokenizer_file
from skytiles.session import written
from skytiles.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or a score under the calibrated limit."""
    return keep_known_languages(docs, fit(docs, F.lit(True)))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents of a source share, and drop documents that fail the rules or have too little left."""
    return quality_filter(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates(docs)
    copies = written(found.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048: one row per piece, with its sequence and place."""
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
