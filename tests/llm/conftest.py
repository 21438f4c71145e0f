import os

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("group", T.StringType()), T.StructField("size", T.StringType()),  # names that operators use inside
])


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Invented texts: null, empty, white space, repeats, ties, other scripts, a long one."""
    prose = " ".join(f"word{i % 97} and{i % 13}" for i in range(300))
    return {
        3: None, 4: "", 5: " \n\t", 8: "It's  the\n\n end, isn't it?  ", 9: prose, 10: prose, 11: prose.replace("word5 ", "Word5, "),
        12: "漢字 naïve 😀 <|endoftext|> 123½", 20: "a", 21: prose[:700] + " other ending " * 3, 22: "x" * 5000, 30: " ".join(f"w{i}" for i in range(20_000)),
    }


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "g", "s") for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
