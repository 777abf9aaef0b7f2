"""Tests for PII detection. All addresses, numbers and accounts below are synthetic."""

import re
from hashlib import sha256

from pyspark.sql.functions import lit

from spokeflow.llm import queries
from spokeflow.llm.personal_data import with_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_strings


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (i % 2 + 1), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, *texts):
    rows = with_personal_data(documents(spark, enumerate(texts))).collect()
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.personal_data
        ]
        for row in rows
    ]


def test_report_matches_reference_regexes(spark, tmp_path):
    fragments = [
        *"0123456789..--  +()@_a🙂é\n",
        "a@b.c",
        "4111 1111 1111 1111",
        "10.0.0.",
        "256",
        "+33 6 12",
        "000000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000001.2.3.4.5.6.7.8",
        *generate_random_strings(1, fragments, 3000),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())
    assert len(report) == len(texts)
    for row, spans in zip(report, map(plain_spans, texts)):
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        ), texts[row.doc_id]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "x 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.8)],
        "Visa: 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 1.0)],
        "Visa: 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "Konto GB82WEST12345698765432": [("iban", "GB82WEST12345698765432", 1.0)],
        "Konto GB83WEST12345698765432": [],
        "123-45-6789 is the SSN": [("ssn", "123-45-6789", 0.65)],
        "123-45-6789 is a part": [],
        "SSN 666-45-6789": [],
        "TÉLÉPHONE 01 99 00 12 34": [("local_phone", "01 99 00 12 34", 0.65)],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.65)],
        "call about order 01 99 00 12 34": [],
    }
    assert dict(zip(cases, collect_pii_spans(spark, *cases))) == cases


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs_text = "a" * 300_000 + " @ " + "7" * 300_000 + " x@y" + ".z" * 100_000
    many_emails_text = "é a@b.c " * 20_000
    long_run_spans, email_spans = collect_pii_spans(
        spark, long_runs_text, many_emails_text
    )
    assert [(kind, len(match)) for kind, match, _ in long_run_spans] == [
        ("email", 200_003)
    ]
    assert email_spans == [("email", "a@b.c", 0.9)] * 20_000


def test_handles_duplicates_null_keys_column_conflicts_and_empty_input(spark):
    docs_df = documents(spark, [(None, "a@b.c")] * 2).withColumn(
        "personal_data", lit(1)
    )
    result_df = with_personal_data(docs_df)
    assert result_df.collect() == [(None, "a@b.c", [("email", 0, 5, 0.9)])] * 2
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert with_personal_data(documents(spark, [])).collect() == []
