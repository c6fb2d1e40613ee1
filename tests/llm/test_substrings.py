import collections
import itertools
import random

import pytest

from cartload.llm.substrings import remove_duplicate_passages
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, split_words


def brute_force_substring_dedup(rows, length):
    def get_ngrams(words):
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    counts = collections.Counter(
        ngram for row in rows for ngram in get_ngrams(split_words(row[1]))
    )
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        runs = itertools.groupby(range(len(words)), removed.__contains__)
        spans = [
            (run[0], run[-1] + 1)
            for run in (list(run) for is_removed, run in runs if is_removed)
        ]
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), spans, kept_text


@pytest.mark.parametrize(("length", "anchor"), [(12, None), (9, 1), (10, 10)])
def test_substring_dedup_matches_brute_force_for_any_anchor_length(
    spark, at_scale, length, anchor
):
    rng = random.Random(length)
    passage = split_words(generate_text("shared", 40))
    # A two-word vocabulary produces duplicate substrings of every length by chance.
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(40)]
    for n in range(60):
        excerpt = passage[rng.randrange(15) : rng.randrange(20, 41)]
        texts.append(
            f"{generate_text(n, n % 20)}\n{' '.join(excerpt)}\t{generate_text(-n - 1, n % 7)}"
        )
    texts += ["echo " * length, "again " * (length + 1), "p q r " * 20]
    texts += [
        f"{generate_text('inner', length)} between {generate_text('inner', length)}"
    ]
    texts += [
        f"{side} {generate_text('short', length - 1)} {side}"
        for side in ("left", "right")
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    deduplicated = remove_duplicate_passages(
        documents(spark, rows), min_words=length, anchor_words=anchor
    ).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.spans], row.kept_text)
        for row in deduplicated
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()
