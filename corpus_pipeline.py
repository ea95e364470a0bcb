"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads all that the one before it kept. Toxic documents go first,
then junk; of near duplicates one stays; passages that occur earlier are cut;
what remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import queries
from tripmart.session import new_run_dir

STAGES = [
    ("toxicity", queries.without_toxic),
    ("quality", queries.without_junk),
    ("near duplicates", queries.without_copies),
    ("repeated passages", queries.without_passages),
    ("packing", queries.sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces with their token ids.

    Each stage's result is written as Parquet below the session's shared
    folder and read again, so a lost executor never repeats earlier stages.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
