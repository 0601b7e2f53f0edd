"""Synthetic test corpora: generated text in artificial languages, plus edge-case inputs."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from skyherald.sources.tables import literal_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ri to mu sen pa lo ni ve da".split(),
    "bb": "sch ung ei ber lich ach ö keit zu st".split(),
    "cc": "да ни ко ра ме ту жи по ле ск".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "12345 !!! ...",
    "tab\tand no-break space\x1cseparator\x85next \x00 nul",
    "İstanbul ΣΊΣΥΦΟΣ straße é é ́ 😀😀 𝒜𝒷 漢字かな",
    "same line\nsame line\n\n \nsame line\r\nother",
    "again " * 400,
    "x" * 200_000,
]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 10 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return literal_table(spark, rows, schema).repartition(3)


def make_texts_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by doc_id, as tuples, or as scalars for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
