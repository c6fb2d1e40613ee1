import pytest

from cartload.operators import prefilter


@pytest.mark.parametrize(("filter_words", "most_passed"), [(1 << 20, 1010), (4, 3000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, filter_words, most_passed
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", filter_words)
    df = spark.range(3000)
    keys = spark.range(0, 3000, 3)
    candidate_ids = {
        n for (n,) in prefilter.bloom_semi_join(df, keys, ["id"]).collect()
    }
    assert set(range(0, 3000, 3)) <= candidate_ids and len(candidate_ids) <= most_passed
    unmatched_ids = sorted(
        n for (n,) in prefilter.exact_anti_join(df, keys, ["id"]).collect()
    )
    assert unmatched_ids == [n for n in range(3000) if n % 3]
