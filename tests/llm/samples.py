"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.sources.frames import create_local_df
from tests.comparing import collect_rows

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en".split(),
    "de": "sch ung ei ch ä ü keit zu pf tz ge be".split(),
}

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept size shard slot count root label score rate copies stratum signals bucket block start spans length piece "
    "sequence_id offset trains version document node key draw weight"
).split() + ["odd.name"]


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "en") -> str:
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in words(rng, count, lang)
    ).strip()


def junk(rng: random.Random, count: int, lang: str = "en") -> str:
    styles = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: f"{word} |",
    )
    return " ".join(map(rng.choice(styles), words(rng, count, lang)))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[position : position + num_removed] = [
            f"x{rng.randrange(10**6)}"
        ] * num_added
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with up to three partitions from (doc_id, text[, lang[, source]]) rows."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, rows_with_defaults, DOCUMENT_SCHEMA).coalesce(3)


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return create_local_df(spark, rows, {"doc_id": "bigint", "label": label_type})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, ties, duplicate rows and IDs, and special characters."""
    rng = random.Random(0)
    shared_text = prose(rng, 80)
    duplicate_row_text = prose(rng, 70)
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, shared_text, None, "web"),
        (5, shared_text, "en", "books"),
        *[(6, duplicate_row_text, "en", "web")] * 2,
        (7, "an earlier version", "de", "web"),
        (7, prose(rng, 60, "de"), "de", "web"),
        (None, prose(rng, 90), "en", "books"),
        (None, None, None, None),
        (
            -8,
            "Ünï cödé \U0001f695 <|endoftext|> it's\x00 12345  a\n\n b",
            "de",
            "books",
        ),
        (2**40, prose(rng, 190_000), "en", "web"),
        (9, "=" * 3000, "en", "web"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, make_edge_case_rows()).withColumns(
        {name: F.lit("untouched") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_texts_by_id(docs_df: DataFrame) -> dict[int, str]:
    """Collect texts by document ID, with the same preprocessing that the cross-document operators apply."""
    return dict(
        sorted(collect_rows(corpus.ensure_unique_ids(corpus.select_texts(docs_df))))
    )
