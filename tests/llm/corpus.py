"""Small test corpora. All text is synthetic."""

import re
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "xa": "ta re mi lon ke sha the ing or an".split(),
    "xb": "zu pf ach keit ung ü ö sch ber ge".split(),
    "xc": "ра бо ти ко не да ми ст ов ый".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row score size share weight draw group copies threshold fingerprint identity component hashes spans length "
    "offset words lines kept distance fit digest bytes toxic count key col"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "xa"
    source: str | None = "web"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def random_text(rng: Random, num_words: int, lang: str = "xa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[Doc]:
    """Build a corpus of regular documents, duplicates, shared passages and edge-case rows."""
    rng = Random(1)
    docs = [
        Doc(doc_id, random_text(rng, rng.randint(20, 150), lang), lang, source)
        for doc_id, lang, source in zip(
            range(60), [*SYLLABLES] * 20, ["web", "web", "Books", "é", None] * 12
        )
    ]
    passage = random_text(rng, 70)
    long_text = random_text(rng, 30_000)
    return [
        *docs,
        docs[7],
        docs[7],
        docs[8]._replace(text=random_text(rng, 90)),
        *(docs[3]._replace(doc_id=doc_id) for doc_id in range(100, 130)),
        Doc(200, f"{random_text(rng, 9)} {passage}\n{random_text(rng, 30)}"),
        Doc(201, f"{passage} {random_text(rng, 1)} {passage}".replace(" ", " \t")),
        Doc(202, f"{long_text} {passage}"),
        Doc(203, f"One more. {long_text.upper()}", None),
        Doc(None, passage),
        Doc(None, None, None, None),
        Doc(-5, "again " * 400),
        Doc(2**62, "again " * 51),
        Doc(300, None),
        Doc(301, ""),
        Doc(302, " \n\t\x0b\x0c\r ", source="blank"),
        Doc(303, "Éa"),
        Doc(304, "two Words"),
        Doc(305, "no break em \x1c\x85 🙂 \x00 a#b|c\nline\n\nline\n \n \nline\r\n"),
        Doc(306, "12 34 !?"),
    ]


def create_documents_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns whose names collide with the operators' own."""
    df = spark.createDataFrame(
        docs, "doc_id long, text string, lang string, source string"
    )
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)
