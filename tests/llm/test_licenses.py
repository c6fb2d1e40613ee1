import re

import pyarrow.parquet as pq
import pytest

from cartload.llm import queries
from cartload.llm.licenses import LshBanding, scan_licenses
from cartload.llm.notices import LICENSE_NOTICES
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(tokens, tokens[1:], tokens[2:], strict=False))


TEMPLATES = [
    (name, shingles(text)) for name, texts in LICENSE_NOTICES.items() for text in texts
]


def brute_force_licenses(text):
    doc_shingles = shingles(text)
    return sorted(
        {
            name
            for name, template in TEMPLATES
            if len(template & doc_shingles) / len(template) >= 0.8
        }
    )


@pytest.mark.parametrize("similarity", [0.05, 0.125, 0.6, 0.9, 1.0])
def test_lsh_banding_meets_recall_guarantee(similarity):
    assert (
        LshBanding.guaranteeing(similarity, 1e-4).collision_probability(similarity)
        >= 1 - 1e-4
    )


def test_detects_every_notice_at_any_window_offset(spark):
    notices = [
        (name, text) for name, texts in LICENSE_NOTICES.items() for text in texts
    ]
    texts = [
        (
            name,
            f"{generate_text(offset, offset)}\n# {text.upper()}! {generate_text(text, offset % 3 * 9)}",
        )
        for name, text in notices
        for offset in range(13)
    ]
    texts.append(
        ("MIT", f"{generate_text('long', 20_000)} Released under the MIT License.")
    )
    rows = [(n, text) for n, (_, text) in enumerate(texts)] + EDGE_CASE_ROWS
    actual = scan_licenses(documents(spark, rows)).select("doc_id", "licenses")
    assert all(name in brute_force_licenses(text) for name, text in texts)
    assert_same_rows(actual, [(row[0], brute_force_licenses(row[1])) for row in rows])


def test_containment_accepts_small_edit_but_rejects_scattered_fragments(spark):
    words = [f"w{n}" for n in range(22)]
    edited = " ".join(words).replace("w10", "other")
    scattered = f"{' '.join(words[:12])} {generate_text(1, 200)} {' '.join(words[10:])}"
    docs = documents(spark, [(1, edited), (2, scattered)])
    actual = scan_licenses(docs, {"Own": [" ".join(words)]}).sort("doc_id")
    assert [row.matches for row in actual.collect()] == [[("Own", 17 / 20)], []]


def test_document_licenses_query_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [(row["doc_id"], brute_force_licenses(row["text"])) for row in rows]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        queries.document_licenses(spark, sample_dir).drop("matches"), expected
    )


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="fewer than 3 tokens"):
        scan_licenses(documents(spark, []), {"MIT": ["MIT License"]})
