"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka ko ku ta to tu sk st rk nn ö ä".split(),
    "south": "la le li ma me mi ra re ri na ñ ó".split(),
    "east": "да де ди ва ве ви жо шу щя".split(),
    "west": "λα λε λι φω ψυ θη ξο".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "x",
    "12 34 !?",
    "  two  blanks\n\nand lines \r\n at the end  ",
    "it's we'll \u00a0 wide\u3000space \u2003 zero\x00byte",
    "日本語のテキスト 😀😀 ﬁ İ ß \ufeff e\u0301",
    "<|endoftext|> <s> </s>",
    "a" * 5000,
    "ab" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score rejected lang_pred place features fingerprint digest set_id class_id n_links secrets "
    "repeats _repeats start end bytes shard home piece length offset ids pivot part floor payload "
    "hash original file row a.b"
).split()


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign large, sparse document IDs, some of them negative."""
    return {(index - 3) * 10**12 + 7: text for index, text in enumerate(texts)}


def make_documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame of the texts in random order, with extra columns to test name collisions."""
    rows = list(texts.items())
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    return df.union(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
