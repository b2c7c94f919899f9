"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables), where ``tables`` is the folder with the
labels and the benchmark, and returns a DataFrame. All but the last return the
columns of ``docs``. ``run`` stores every stage's result before the next one
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import bpe, decontaminate, lines, quality, simhash
from ledgerlark.llm.tables import read_table
from ledgerlark.session import new_run_folder

#: Tells rows apart whose id is null or repeated: by the id, null last, then by the text. Rows
#: that agree in both are copies. It follows from the row, so a task that runs again gives the same.
ROW_KEY = "struct(doc_id is null as unnamed, doc_id, xxhash64(text) as a, xxhash64('again', text) as b)"


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the quality model accepts."""
    model = quality.learn_from_tables(spark, tables)
    judged = quality.score_quality(docs.withColumn("_text", F.col("text")), model, "_text")
    return judged.where("score >= 0.5").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that earlier documents already have."""
    cut = lines.drop_repeated_lines(docs.withColumn("_row", F.expr(ROW_KEY)), key="_row")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    rows = docs.withColumn("_row", F.expr(ROW_KEY))
    groups = simhash.near_duplicate_groups(rows, "_row", shingle_words=4, most_bits=4)
    kept = groups.select(F.col("component_id").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    rows = docs.withColumn("_row", F.expr(ROW_KEY))
    leaks = decontaminate.find_leaks(rows, read_table(spark, tables, "benchmark"), "_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    vocabulary = bpe.load_rank_file()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return bpe.encode_and_decode(texts, vocabulary).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.col("text").cast("binary")).alias("is_lossless"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents of a tables folder through all stages."""
    docs = read_table(spark, tables, "documents")
    folder = new_run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
