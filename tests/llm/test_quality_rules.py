"""Tests that quality rules compute exact metrics, reject each kind of low-quality text, and run as one projection."""

from pyspark.sql.functions import avg, col

from callweave.llm import queries
from callweave.llm.quality_rules import Threshold, apply_rules
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import generate_prose, write_corpus


def test_metrics_match_brute_force(spark, mixed_rows, tmp_path):
    result_df = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=mixed_rows)
    )
    expected = []
    for doc_id, text in mixed_rows:
        n_words, *_, n_repeated = metrics = brute_force.compute_base_metrics(text)
        expected.append(
            (doc_id, *metrics, n_words < 50 or 100 * n_repeated > 50 * n_words)
        )
    assert_same_rows(result_df.drop("kept", "broken_rules").collect(), expected)
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_each_rule_flags_only_its_target_text(documents):
    lines = [generate_prose(line, 12) for line in range(10)]
    text_by_rule = {
        "": "\n".join(lines),
        "too_short": generate_prose(0, 49),
        "repeated_phrases": " ".join(lines[:4] * 2),
        "word_length": " ".join(
            word if len(word) < 4 else word * 3
            for word in generate_prose(0, 80).split()
        ),
        "symbols": generate_prose(0, 80).replace(" ", " | ", 20),
        "capitals": " ".join(
            word if len(word) < 4 else word.upper()
            for word in generate_prose(0, 80).split()
        ),
        "few_stop_words": " ".join(
            word for word in generate_prose(0, 80).split() if len(word) > 3
        ),
        "repeated_lines": "\nmenu\n".join(lines)
        + "".join(f"\nmenu\n{n}\nmenu" for n in range(6)),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.." for line in lines),
    }
    actual = collect_sorted_rows(
        apply_rules(documents(enumerate(text_by_rule.values()))),
        "doc_id",
        "broken_rules",
        "kept",
    )
    assert actual == [
        (doc_id, (name,) if name else (), not name)
        for doc_id, name in enumerate(text_by_rule)
    ]


def test_thresholds_are_inclusive(documents):
    rules = [
        Threshold("marks", "n_symbols", "n_words", at_most=0.5),
        Threshold("size", "n_words", at_least=2),
    ]
    result_df = apply_rules(documents(enumerate(["a# b", "a## b", "", "a"])), rules)
    assert collect_sorted_rows(result_df, "doc_id", "broken_rules") == [
        (0, ()),
        (1, ("marks",)),
        (2, ("size",)),
        (3, ("size",)),
    ]


def test_stop_word_rule_applies_only_to_supported_languages(frame):
    text = " ".join(f"sana{i}" for i in range(60))
    df = frame("lang string, text string", [(None, text), ("en", text), ("fi", text)])
    assert collect_sorted_rows(apply_rules(df, language="lang"), "lang", "kept") == [
        (None, True),
        ("en", False),
        ("fi", True),
    ]


def test_results_agree_with_labels_for_samples_meeting_min_length(spark, sample_tables):
    labels_df = queries.read(spark, sample_tables, "labels")
    joined_df = (
        queries.quality_verdicts(spark, sample_tables)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert (
        joined_df.agg(avg((col("kept") == (col("quality") == 1)).cast("int"))).first()[
            0
        ]
        > 0.99
    )


def test_plan_has_no_shuffle_join_or_python_udfs(spark, sample_tables):
    plan = get_physical_plan(queries.quality_verdicts(spark, sample_tables))
    assert not any(node in plan for node in ("Exchange", "Join", "Python", "Arrow"))
