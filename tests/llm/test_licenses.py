import re
from collections import Counter

import pytest

from isotherm.llm.licenses import TEMPLATES, Template, scan_licenses
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, with_conflicting_columns


def run_license_scan(spark, texts, *templates):
    # Without the coalesce, Spark would scan the local rows at planning time, before constant folding.
    docs_df = make_documents_df(spark, list(enumerate(texts))).coalesce(1)
    return sorted(scan_licenses(docs_df, templates or TEMPLATES).collect())


def test_each_template_matches_its_own_text_with_full_score(spark):
    texts = [
        f"Some text. {re.sub('[{}]', '', template.wording).upper()}."
        for template in TEMPLATES
    ]
    for template, row in zip(TEMPLATES, run_license_scan(spark, texts), strict=True):
        assert (row.labels, row.score) == ([template.label], 1.0)


def test_rare_words_at_expected_offsets_do_not_match_alone(spark):
    texts = [
        "under a mit license",
        "under the license mit",
        "mit license",
        "under the mit",
        "cc by ñc",
    ]
    assert [row.matches for row in run_license_scan(spark, texts)] == [[]] * len(texts)


def test_key_phrases_are_required_and_other_words_only_raise_score(spark):
    template = Template("free", "you may {copy this} work {without asking}")
    texts = [
        "you may copy this work without asking",
        "copy this, even without asking",
        "you may copy this",
    ]
    exact, reworded, incomplete = run_license_scan(spark, texts, template)
    assert 1.0 == exact.score > reworded.score > incomplete.score == 0.0
    assert (reworded.labels, incomplete.labels) == (["free"], [])


def test_finds_overlapping_and_single_word_matches(spark):
    (row,) = run_license_scan(
        spark, ["la la la, gpl"], Template("a", "{la la}"), Template("b", "{GPL}")
    )
    assert [(match.start, match.label) for match in row.matches] == [
        (0, "a"),
        (1, "a"),
        (3, "b"),
    ]


def test_lowercasing_does_not_map_non_ascii_to_ascii(spark):
    kelvin_row, ascii_row = run_license_scan(
        spark, ["\N{KELVIN SIGN}ey", "Key"], Template("key", "{key}")
    )
    assert (kelvin_row.labels, ascii_row.labels) == ([], ["key"])


def test_handles_long_text_with_many_matches(spark):
    (row,) = run_license_scan(spark, ["x " * 200_000 + "CC-BY-NC " * 20_000])
    assert (row.n_words, len(row.matches), row.matches[-1].start) == (
        260_000,
        20_000,
        259_997,
    )


def test_preserves_rows_and_avoids_python_udfs_and_shuffles(spark, capsys):
    rows = [(1, None), (2, ""), (None, "cc by nc"), (None, "cc by nc")]
    result_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    assert count_rows_by_value(
        result_df, "doc_id", "n_words", result_df["score"] > 0, "words"
    ) == Counter(
        [(1, 0, False, "extra"), (2, 0, False, "extra")]
        + [(None, 3, True, "extra")] * 2
    )
    result_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        run_license_scan(spark, ["text"], Template("vague", "no braces here"))
