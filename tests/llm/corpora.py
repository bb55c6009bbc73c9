"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.session import create_local_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ble".split(),
    "de": "sch ung keit ver ge ü ach pf tz lich ß ein ö zu".split(),
    "ru": "ско ов ни пра ет ль жи да что вы".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row text_hash found_id spans score words tokens size digest row_id length start rank count label labels window
    satisfied item_id quality keeper n_links training word lang_pred sequence_id offset
""".split()


def generate_text(seed: object, n_words: int = 120, lang: str = "en") -> str:
    """Generate synthetic words. Texts from different seeds have no long word sequence in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate_text(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` words in `text` with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return (
        create_local_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of `columns`."""
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
