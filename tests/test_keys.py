"""Test key matching and join helpers."""

from skyledger.operators.keys import flag_unmatched, salted_join, anti_join
from tests.samples import values


def test_key_matching_is_null_safe_per_column(spark):
    left_df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), (NULL, NULL) AS rows(one, two)"
    )
    right_df = spark.sql(
        "VALUES ('a', NULL), ('a', NULL), (NULL, NULL), ('b', 'b') AS other(one, two)"
    )
    assert values(anti_join(left_df, right_df, ["one", "two"])) == [(None, "a")]
    assert values(flag_unmatched(left_df, right_df, ["one", "two"], "new")) == [
        ("a", None, False),
        (None, "a", True),
        (None, None, False),
    ]


def test_keys_match_across_integer_widths(spark):
    int_df = spark.sql("VALUES 1, 2 AS narrow(id)")
    long_df = spark.sql("VALUES 2L, 9000000000L AS wide(id)")
    assert values(anti_join(int_df, long_df, ["id"])) == [1]
    assert values(anti_join(long_df, int_df, ["id"])) == [9_000_000_000]


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(600).selectExpr(
        "id", "if(id < 400, 'hot', string(id)) AS city"
    )
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('500', 2), ('absent', 3) AS lookup(city, value)"
    )
    assert values(
        salted_join(skewed_df, lookup_df, ["city"], spread_by="id")
    ) == values(skewed_df.join(lookup_df, "city"))
