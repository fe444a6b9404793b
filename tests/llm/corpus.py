"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.frames import create_local_dataframe

COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from".split()
)
SYLLABLES = "ba ke li mo nu ra se ti vo wu zan dor pel gim".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudowords mixed with common English words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(
                COMMON_WORDS, [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
            )[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "ÉCOLE École école İstanbul \U0001f600\U0001f600 no\u00a0break a\x00b \x1c\x85 你好",
    "  leading, trailing and   inner  spaces ▁ marks▁▁here <s> \ufffd ",
    "line\nline\n\n \n \nline\r\n#*$%&|<> line\n",
    "a " * 40,
    "x" * 5000,
    prose(0, 30_000),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, tiny and very long texts, a null id, and duplicate rows and ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, (None, prose(1)), (90, prose(2)), (90, prose(2)), (90, prose(3))]


def documents(
    spark: SparkSession, rows: list[tuple], lang: str | None = "en"
) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with extra columns that collide with operator columns."""
    internal_names = "row key overlap fingerprint text_hash digest size draw n words kept data word a.b"
    colliding_columns = (f"'{name}' AS `{name}`" for name in internal_names.split())
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    lang_sql = f"'{lang}'" if lang else "string(NULL)"
    return df.selectExpr("*", f"{lang_sql} AS lang", *colliding_columns)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order(map(tuple, df.select(*columns or df.columns).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)
