"""Test the DataFrame helpers shared by the corpus operators."""

from pyspark.sql.functions import lit

from fraudloom.llm.tables import narrowed, pack, unpack
from tests.builders import frame


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark):
    keys_df = spark.range(-30_000, 30_000, 7)
    filtered_df = narrowed(spark.range(-30_000, 30_000), keys_df, "id")
    assert (
        keys_df.subtract(filtered_df).isEmpty()
        and filtered_df.count() < 1.01 * keys_df.count()
    )


def test_unpack_replaces_input_column_with_same_name_in_place(spark):
    input_df = frame(spark, "Score string, `a.b` int, row int", [("old", 1, 2)])
    result_df = unpack(
        pack(input_df, score=lit(0.5), kept=lit(True), hidden=lit(0)), "score", "kept"
    )
    assert list(result_df.first().asDict().items()) == [
        ("score", 0.5),
        ("a.b", 1),
        ("row", 2),
        ("kept", True),
    ]
