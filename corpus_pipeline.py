"""From raw documents to training tokens: the stages of the text pipeline, in order.

Each stage gets what the one before kept and returns what it keeps, as Parquet in the session's
shared folder. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.corpus import read_table, written
from strata.llm.decontamination import drop_contaminated
from strata.llm.language_id import keep_identified
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.sentencepiece_codec import encode_documents
from strata.llm.simhash import keep_one_of_each

STAGES = [
    ("language", keep_identified),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_contaminated),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of `source_dir`."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
