"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, lit

from linkloom.llm.text import ByteStringArray
from tests.support import rows_of, table

WORDS = [
    "".join(random.Random(seed).choices("abcdefgHé日😀", k=1 + seed % 9))
    for seed in range(300)
]


def generate_text(seed: int, num_words: int, vocabulary: list[str] = WORDS) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def make_edge_case_docs() -> list[tuple[int | None, str | None]]:
    """Build documents with nulls, tied IDs and duplicate rows.

    One shared passage and one duplicated text each appear in about a third of the rows.
    """
    passage = generate_text(1, 30)
    duplicate_text = generate_text(2, 45)
    tied_text = generate_text(3, 40)
    docs = [
        (100 - n, f"{generate_text(10 + n, n)} {passage}\n{generate_text(50 + n, 9)}")
        for n in range(16)
    ]
    docs += [(200 + n, duplicate_text) for n in range(16)]
    docs += [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "one"),
        (None, None),
        (-(2**63), generate_text(4, 25)),
    ]
    docs += [
        (5, tied_text),
        (5, tied_text),
        (5, f"other start {tied_text}"),
        (2**63 - 2, generate_text(4, 25)),
    ]
    docs += [
        (None, f"{generate_text(5, 30)} {duplicate_text}"),
        (None, generate_text(5, 30)),
    ]
    docs += [
        (300, duplicate_text.replace(" ", " \t\r\n")),
        (301, duplicate_text.upper()),
        (302, "é" * 200),
    ]
    docs += [
        (303, "è" + "é" * 30 + "ê"),
        (304, "la " * 90),
        (305, f"{passage} \0 {passage}"),
    ]
    return docs + [(310 + n, generate_text(n, 120, ["a", "b"])) for n in range(6)]


def create_docs_df(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    return table(spark, docs, "doc_id bigint, text string")


def with_passthrough_columns(docs: DataFrame, *conflicting_cols: str) -> DataFrame:
    """Add columns that an operator must preserve, some of which collide with its own names."""
    passthrough_cols = {
        "a.b c": create_map(lit("key"), array(lit(1.5), lit(None))),
        "seen": lit(datetime(2024, 5, 6, 7, 8)),
    }
    internal_cols = (
        "c0",
        "fields",
        "findings",
        "leader",
        "own",
        "simhash",
        "receiver",
        "_salt",
    )
    return docs.withColumns(
        passthrough_cols
        | dict.fromkeys((*internal_cols, *conflicting_cols), lit("mine"))
    )


def assert_input_preserved(
    result: DataFrame, docs: DataFrame, *replaced_cols: str
) -> None:
    """Assert that ``result`` has unique column names and preserves all but ``replaced_cols``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved_cols = [f"`{name}`" for name in docs.columns if name not in replaced_cols]
    assert rows_of(result.select(preserved_cols)) == rows_of(
        docs.select(preserved_cols)
    )


def make_texts(*texts: str | bytes | None) -> ByteStringArray:
    return ByteStringArray.of(pa.array(texts, pa.binary()))
