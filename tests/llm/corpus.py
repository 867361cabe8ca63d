"""Builders for small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

SYLLABLES = {
    "en": ["th", "er", "on", "ing", "ed", "sh", "wh", "ly", "ea", "nd", "ble", "ou"],
    "de": ["sch", "ung", "keit", "ü", "tz", "pf", "ge", "ß", "lich", "ein", "ä", "zu"],
    "es": ["ción", "ñ", "que", "rr", "ll", "ado", "í", "mente", "os", "ja", "ue", "co"],
}

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CLASHING_NAMES = """
    key digest label row words shingles sketch size count rank start end kind score spans sanitised lang_pred predicted
    evidence n_shingles component_id is_first findings license dice host path rule verdict block item_id n_words offset
    length distance repository owner toxic _summary_digest _summary_doc_id dotted.name
""".split()


def generate_words(seed: int, num_words: int, language: str = "en") -> list[str]:
    """Generate synthetic words that resemble the given language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    return " ".join(generate_words(seed, num_words, language))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"x{seed}y{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in rows.columns}
    )


def executed_plans(spark: SparkSession, start_execution_id: int = 0) -> list[str]:
    """Return the physical plans of the session's queries from `start_execution_id` onward."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(start_execution_id, next_query_number(spark))
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def next_query_number(spark: SparkSession) -> int:
    spark.range(1).count()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .executionId()
        + 1
    )
