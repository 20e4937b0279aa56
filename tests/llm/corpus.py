"""Small made-up corpora for the tests: invented words, copies, near copies, shared passages, odd rows."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, place string, row string"


def passages(seed: int, count: int, length: int) -> list[str]:
    dice = random.Random(seed)
    return [" ".join(dice.choice("abcdefgh") + dice.choice("xyz") + str(dice.randrange(40)) for _ in range(length)) for _ in range(count)]


def texts(seed: int = 1) -> list[str | None]:
    """About a hundred texts: null, empty, white space only, ties, copies, near copies and shared passages."""
    dice = random.Random(seed)
    shared = passages(seed + 1, 3, 70)
    out: list[str | None] = [None, "", " \t\n", "one", "One two", "one  two\n", "onetwo", "é ü ß ı", "A b\x1cc\x85d"]
    for number, text in enumerate(passages(seed + 2, 40, 90)):
        out.append(text)
        if number % 4 == 0:
            out += [text, text.replace(" ", "\n", 3) + " "]
        if number % 4 == 1:
            out.append(text + " end")
        if number % 4 == 2:
            out.append(f"{text[:150]} {dice.choice(shared)} {text[150:]}")
    out.append(" ".join(passages(seed + 3, 5, 400)))
    return out


def documents(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Rows in shuffled id order, with columns named like the ones that the operators add themselves."""
    ids = list(range(len(values)))
    random.Random(9).shuffle(ids)
    sources = [None, "a", "a", "a", "b", "c", "Z", "é"]
    rows = [(i, text, "en", sources[i % len(sources)], f"p{i}", f"r{i}") for i, text in zip(ids, values, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
