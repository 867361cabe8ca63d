"""Five-stage pipeline, built on `callblotter.llm`, that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last return rows of
`documents`, passing extra columns through unchanged regardless of their names. Every stage processes texts of any
length without truncation, accepts nulls in any column, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from callblotter.llm.decontamination import drop_contaminated
from callblotter.llm.frames import read_corpus_table
from callblotter.llm.jaccard_join import drop_near_duplicates
from callblotter.llm.language_id import fit_language_model, keep_identified
from callblotter.llm.packing import pack_documents
from callblotter.llm.sanitisation import sanitise
from callblotter.plans.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages labelled in `lang`.

    Filtering depends only on the text, so duplicate rows are kept or dropped together. If no row has a `lang`,
    all texts containing a letter are kept.
    """
    return keep_identified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact and near duplicates.

    Null ids sort last, and ties are broken by the smallest text digest. All null and blank texts are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the data directory's `benchmark` table.

    Filtering depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sanitise each text without dropping rows, updating `n_chars` where the text changes.

    Identical texts produce identical results. Null and empty texts are left unchanged.
    """
    sanitised = sanitise(docs.select("text", struct("*").alias("row")))
    masked_row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", length("sanitised").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("sanitised") != col("text"), masked_row).otherwise(col("row"))
    return sanitised.select(row.alias("row")).select("row.*")


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack all tokens into sequences of 4096 and return one row per document chunk, with its token `ids`.

    A null or empty text yields only the end token. Duplicate rows and rows without an id are packed like any other.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the data directory's `documents` and return the final stage's output.

    Each stage's output is written as Parquet to a subdirectory of `output_dir` named after the stage, then read back.
    `output_dir` defaults to a new directory under `spark.checkpoint.dir`. Existing output is never overwritten.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    df = read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, df, data_dir).write.parquet(f"{base_dir}/{name}")
        df = spark.read.parquet(f"{base_dir}/{name}")
    return df
