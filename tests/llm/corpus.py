"""Synthetic text and colliding column names for testing the corpus operators."""

import random
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The operators' output and intermediate column names, plus one name that needs quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "_key",
        "__key",
        "size",
        "count",
        "node",
        "root",
        "kept",
        "component_id",
        "digest",
    ),
    *(
        "n_words",
        "host",
        "_host",
        "_verdict",
        "_record",
        "failed_rules",
        "removed_runs",
        "_found",
    ),
    *(
        "_removed",
        "_times",
        "_cell",
        "_base",
        "origin",
        "weight",
        "target",
        "epoch",
        "block",
    ),
    *(
        "slot",
        "Shard",
        "features",
        "score",
        "quality",
        "token_ids",
        "decoded",
        "spans",
        "a.b",
    ),
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@dataclass
class TextGenerator:
    chance: random.Random

    def words(self, num_words: int) -> list[str]:
        syllables = [c + v for c in "bcdfglmnprstv" for v in "aeioué"]
        return ["".join(self.chance.choices(syllables, k=3)) for _ in range(num_words)]

    def line(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        tokens = text.split(" ")
        for index in self.chance.sample(range(len(tokens)), num_edits):
            tokens[index] = self.line(1)
        return " ".join(tokens)
