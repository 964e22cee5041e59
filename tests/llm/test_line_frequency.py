"""Tests for text counts and the removal of lines with a high document frequency within a host."""

from __future__ import annotations

from lossbook.llm import queries, queries_sql
from lossbook.llm.line_frequency import LineFrequencyThresholds, remove_frequent_lines
from lossbook.llm.text_counts import COUNT_FIELDS, text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_frames_equal,
    get_executed_plan,
    collect_records,
    run_sql,
)

MAX_THREE_DOCS_LIMITS = LineFrequencyThresholds(max_documents=3, max_share=1.0)


def index_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in collect_records(df)}


def test_text_counts_match_hand_computed_values(spark):
    text = "a b c d e\nÉé <b> 42!\n \na b c d e\n \nso so."
    counts = [
        row[0].asDict()
        for row in create_documents(spark, [(1, text), (2, None)])
        .select(text_counts())
        .collect()
    ]
    assert counts[0] == dict(
        n_words=15,
        n_distinct_words=10,
        n_short_words=14,
        n_echo_words=0,
        n_repeat_words=10,
        n_lines=4,
        n_dup_lines=1,
        word_chars=23,
        n_symbols=2,
        n_upper=0,
        n_lower=15,
        n_digits=2,
        n_pauses=1,
        n_exclamations=1,
    )
    assert counts[1] == dict.fromkeys(COUNT_FIELDS, 0)


def test_removes_line_only_from_host_where_it_is_frequent(spark, large_data_plans):
    footers = ["Page 1 of 9", "  PAGE 22  of\t9\r", "page 3 of 10", "Page 4 of 9"]
    rows = [
        (n, f"{generate_text(n, 12)}\n\n{footer}\nend {generate_text(-n - 1, 2)}", None)
        for n, footer in enumerate(footers)
    ]
    rows += [
        (10 + n, f"{generate_text(10 + n, 12)}\n{footer}\n{footer}", "b")
        for n, footer in enumerate(footers[:3])
    ]
    cleaned = index_by_doc_id(
        remove_frequent_lines(
            create_documents(spark, rows), limits=MAX_THREE_DOCS_LIMITS
        )
    )
    for doc_id, text, host in rows:
        lines = text.split("\n")
        expected = (text, [], 0) if host else ("\n".join(lines[:2] + lines[3:]), [2], 4)
        assert (
            tuple(
                cleaned[doc_id][name]
                for name in ("text", "removed_lines", "n_removed_words")
            )
            == expected
        )
        assert not cleaned[doc_id]["depleted"]


def test_removes_lines_by_relative_frequency_on_small_host(spark):
    rows = [
        (n, generate_text(n, 12) + "\nmenu" * (n < 5) + "\nrare" * (n < 4), "small")
        for n in range(10)
    ]
    rows += [
        (100 + n, generate_text(100 + n, 12) + "\nmenu" * (n < 5), "large")
        for n in range(100)
    ]
    cleaned = index_by_doc_id(remove_frequent_lines(create_documents(spark, rows)))
    removed = {
        doc_id: row["removed_lines"]
        for doc_id, row in cleaned.items()
        if row["removed_lines"]
    }
    assert removed == dict.fromkeys(range(5), [1])


def test_flags_documents_with_too_few_remaining_words_as_depleted(spark):
    banner = generate_text(99, 35)
    rows = [(n, f"{banner}\n{generate_text(n, n)}") for n in (0, 9, 14, 15)] + [
        (20, "short but its own")
    ]
    cleaned = index_by_doc_id(
        remove_frequent_lines(
            create_documents(spark, rows), limits=MAX_THREE_DOCS_LIMITS
        )
    )
    assert {doc_id: row["depleted"] for doc_id, row in cleaned.items()} == {
        0: True,
        9: True,
        14: True,
        15: False,
        20: False,
    }


def test_edge_case_rows(spark):
    long_text = "\n".join(f"shared\n{generate_text(n, 3)}" for n in range(20_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "only one document")] * 5,
        (60, long_text),
    ]
    rows += [
        (None, "shared\nfirst"),
        (None, "second\nshared"),
        (70, "shared"),
        (70, "not shared"),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, rows), "version", "lines", "n_words", "host", "depleted"
    )
    cleaned = collect_records(remove_frequent_lines(docs, limits=MAX_THREE_DOCS_LIMITS))
    expected = [
        (
            doc_id,
            text and "\n".join(line for line in text.split("\n") if line != "shared"),
        )
        for doc_id, text in rows
    ]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in cleaned), key=repr
    ) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(cleaned, "version", "lines", "n_words", "host")
    assert collect_records(remove_frequent_lines(docs.filter("false"))) == []


def test_query_matches_sql_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 500,
        "a\na\r\na\n\n\n",
        *(f"{generate_text(n, 8 * n)}\nAll Rights 20{n}" for n in range(8)),
    ]
    create_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_frames_equal(
        queries.line_frequency(spark, str(tmp_path)),
        run_sql(str(tmp_path), queries_sql.LINE_FREQUENCY_SQL),
    )


def test_query_matches_sql_without_shuffling_text(spark, medium, large_data_plans):
    result_df = queries.line_frequency(spark, medium)
    assert_frames_equal(result_df, run_sql(medium, queries_sql.LINE_FREQUENCY_SQL))
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1
    assert not any(
        "text#" in line
        for line in plan.splitlines()
        if "Join" in line or "Exchange" in line
    )
