"""Small document tables with the rows that break careless code. All texts are made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, row string, found string, id long, words int"
#: A null id and text, empty, blank and mark-only texts, a repeated row, and a very long text.
ROWS = [
    (1, "The cat sat on the mat and looked at the big dog.", "en", "a", None, 5, 1),
    (2, None, None, None, None, None, None),
    (3, "", "en", "", "", 0, 0),
    (4, " \t\n ", None, "b", "x", 1, 2),
    (None, "A row without an id but with a text of some words.", "en", "c", "x", 1, 2),
    (5, "The cat sat on the mat and looked at the big dog.", "en", "a", None, 5, 1),
    (5, "The cat sat on the mat and looked at the big dog.", "en", "a", None, 5, 1),
    (6, "123 456 !!!", None, "d", "y", 7, 7),
    (7, "word " * 60_000 + "é漢\U0001f600", "en", "e", "z", 8, 8),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The other columns carry names that the operators use for columns of their own."""
    return spark.createDataFrame(ROWS, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
