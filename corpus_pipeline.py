"""From raw documents to training sequences, in stages that each read the one before.

Toxic documents go, then lines that many documents share, then all but one of each
group of near copies, then documents that hold benchmark items; what is left is
packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.llm.decontamination import without_benchmark
from yearloom.llm.lines import without_common_lines
from yearloom.llm.near_copies import one_of_each_group
from yearloom.llm.packing import packed_sequences
from yearloom.llm.staging import staged
from yearloom.llm.toxicity import keep_civil

#: Each stage takes the session, the documents that its predecessor kept, and the folder of tables.
STAGES = [
    ("toxicity", keep_civil),
    ("common lines", without_common_lines),
    ("near copies", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass the documents of ``sf_dir`` through all stages and return the last one's rows."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
