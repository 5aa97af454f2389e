"""Small document tables with awkward rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, start int, component_id string"


def invented_texts() -> list[str | None]:
    """Made-up texts: plain, repeated, nearly repeated, sharing passages, very long, odd and missing ones."""
    choose = random.Random(11)
    words = ["".join(choose.choice("abcdeéñ") for _ in range(choose.randint(1, 7))) for _ in range(300)]

    def text(n: int) -> str:
        return "".join(choose.choice(words) + choose.choice([" ", " ", " ", "  ", "\n", ", "]) for _ in range(n))

    passage, copied, long = text(90), text(200), text(6000)
    near = [" ".join(copied.split()[:150 - k] + [f"new{k}"] + copied.split()[150:]) for k in range(6)]
    return [text(80), passage, text(40) + passage + text(30), copied, copied, *near, long, long[:9000], "la " * 400, "",
            None, "one", "one", " \n ", "<|endoftext|> ▁ \\| <|end|>", "\x1c a\x85b　c", text(50) + passage, "Word " * 49]


@pytest.fixture(scope="session")
def awkward(spark):
    """The invented texts, one row of them repeated, with columns named like the operators' own."""
    rows = [(i, text, ["en", "de", None][i % 3], 5, "x") for i, text in enumerate(invented_texts())]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
