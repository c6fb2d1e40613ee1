import collections

import pytest

from cartload.llm.lines import apply_bitmaps, build_keep_bitmaps
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, ascii_lower, documents, null_last


def brute_force_line_dedup(rows, min_docs, keep_first):
    def iter_keyed_lines(text):
        for position, line in enumerate((text or "").split("\n")):
            yield position, line, ascii_lower(line).strip(" \t\n\v\f\r")

    occurrences = collections.defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: null_last(row[0])):
        for position, _, key in iter_keyed_lines(text):
            occurrences[key].append((doc_id, text, position))
    boilerplate = {
        key
        for key in occurrences
        if key and len({entry[:2] for entry in occurrences[key]}) >= min_docs
    }
    for doc_id, text, *_ in rows:
        lines = list(iter_keyed_lines(text))
        kept_lines = [
            line
            for position, line, key in lines
            if key not in boilerplate
            or (keep_first and occurrences[key][0] == (doc_id, text, position))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("keep_first", [True, False])
def test_line_dedup_matches_brute_force_on_skewed_data(spark, at_scale, keep_first):
    rows = [
        (n, f"own {n}\n Menu\r\n\nof three {n // 3}\nof two {n // 2}\nMENU")
        for n in range(90)
    ]
    rows += [
        (100, "\n".join("menu" if n % 97 == 63 else f"line {n}" for n in range(700)))
    ]
    rows += [
        (101, "same\n" * 5),
        (None, "menu"),
        (102, "É"),
        (103, "É"),
        (104, "é"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    actual = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_docs=3, keep_first=keep_first)
    )
    assert actual.select("document.*").columns == docs.columns
    assert_same_rows(
        actual.select("document.doc_id", "n_lines", "n_dropped", "kept_text"),
        brute_force_line_dedup(rows, 3, keep_first),
    )


def test_sparse_bitmap_omits_words_with_no_dropped_lines(spark):
    long_text = "\n".join("footer" if n == 130 else f"line {n}" for n in range(500))
    docs = documents(spark, [(1, "footer\nok"), (2, long_text), (3, "ok")])
    bitmaps = build_keep_bitmaps(docs, min_chars=3).select("doc_id", "bitmap")
    assert bitmaps.collect() == [(2, [(2, ~0b100)])]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).isEmpty()
